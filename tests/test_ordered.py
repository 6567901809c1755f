"""Range scans equal plain windows over many rows, whatever the partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from souk.operators.ordered import previous_within, row_number_within, running_max_before, running_sum_within


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_scans_equal_plain_windows(spark, coalesce):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        rows = spark.range(500_000).select(
            F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 7).alias("g"), F.xxhash64("id").alias("o"),
            F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)).alias("v"))
        w = Window.partitionBy("g").orderBy("o")
        earlier = w.rowsBetween(Window.unboundedPreceding, -1)
        cases = [
            (F.row_number().over(w), row_number_within(rows, ["o"], "x", group=["g"])),
            (F.sum("v").over(w), running_sum_within(rows, ["o"], "v", "x", group=["g"])),
            (F.max("v").over(earlier), running_max_before(rows, ["o"], "v", "x", group=["g"])),
            (F.lag("v").over(w), previous_within(rows, ["o"], "v", "x", group=["g"])),
        ]
        for plain, scanned in cases:
            wanted = rows.withColumn("y", plain)
            both = scanned.join(wanted.select("o", "y"), "o").where(F.col("x").eqNullSafe(F.col("y")))
            assert both.count() == 500_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
