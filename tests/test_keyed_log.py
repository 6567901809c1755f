"""Offsets of the keyed product log follow arrival, and no task holds a whole log partition."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from souk.operators.products import keyed_log
from souk.schemas import PRODUCT_FIELDS


def test_offsets_are_numbered_by_many_tasks(spark):
    rows = spark.range(20_000).select(
        *[F.when(F.col("id") % 50 > 0, F.col("id").cast("string")).alias(f) for f in PRODUCT_FIELDS],
        F.timestamp_seconds(F.col("id") % 7).alias("_arrived_at"), (F.col("id") % 11).cast("string").alias("_source_file"),
        F.col("id").alias("position"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        log = keyed_log(rows).withColumn("task", F.spark_partition_id())
        assert log.where("offset >= 0").select("task").distinct().count() > 3
        arrival = Window.partitionBy("partition").orderBy("_arrived_at", "_source_file", "position")
        wanted = log.withColumn("n", F.row_number().over(arrival) - 1)
        assert wanted.where("n = offset").count() == 20_000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
