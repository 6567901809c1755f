"""Tables whose parts are replaced at once: the lake, the product catalogue, and merges that stop midway."""

import os

import pytest
from pyspark.sql import functions as F

from souk.operators.lake import compact_lake, lake_table, write_lake
from souk.operators.products import latest_versions
from souk.plans import logs, products
from souk.sources.versions import KeyedTable, VersionedTable
from tests.rows import bag


def log_of(spark, records, days=3):
    return spark.range(records).select(
        F.lit("t+1").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"), "id", F.lit(2026).alias("year"), F.lit(3).alias("month"),
        (F.col("id") % days + 1).cast("int").alias("day")).withColumnRenamed("id", "offset")


def test_compaction_keeps_every_record(spark, tmp_path):
    rows, root = log_of(spark, 3000), str(tmp_path)
    write_lake(rows.where("offset < 2000"), root, 100)
    write_lake(rows, root, 100)
    lake = lake_table(spark, root, rows.schema)
    first = {row["day"]: row for row in compact_lake(lake, 400).collect()}
    assert all(row["records"] == 1000 and row["files_before"] >= 10 and row["files_after"] == 3 for row in first.values()) and len(first) == 3
    assert bag(lake.read().collect()) == bag(rows.collect())
    again = compact_lake(lake, 400).collect()
    assert all(row["files_before"] == row["files_after"] == 3 for row in again)
    assert write_lake(rows, root, 100).count() == 3000


def test_stopped_compaction_changes_nothing(spark, tmp_path, monkeypatch):
    rows, root = log_of(spark, 500), str(tmp_path)
    write_lake(rows, root, 50)
    lake = lake_table(spark, root, rows.schema)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_publish", stop)
        with pytest.raises(RuntimeError):
            compact_lake(lake, 1000)
    assert bag(lake.read().collect()) == bag(rows.collect())
    assert {row["files_after"] for row in compact_lake(lake, 1000).collect()} == {1}
    assert bag(lake.read().collect()) == bag(rows.collect())


def test_lake_of_the_log(spark, sf0001, tmp_path):
    before = bag(logs.archive_topics_to_lake(spark, sf0001, str(tmp_path)).collect())
    report = logs.compact_lake_files(spark, sf0001, str(tmp_path)).collect()
    assert sum(row["records"] for row in report) == sum(before.values())
    assert all(row["files_after"] == 1 for row in report)
    assert bag(logs.archive_topics_to_lake(spark, sf0001, str(tmp_path)).collect()) == before


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    rows = spark.range(100).select("id", F.lit(1).alias("v"))
    table = KeyedTable(spark, str(tmp_path), rows.schema, "id", buckets=8)

    def fold(both):
        return both.groupBy("id").agg(F.max("v").alias("v"))

    assert table.read().count() == 0
    table.merge(rows, fold)
    old = table.table.current()[1]
    table.merge(spark.createDataFrame([(5, 7), (5, 3)], rows.schema), fold, version=4)
    table.merge(spark.createDataFrame([(6, 9)], rows.schema), fold, version=4)  # a repeated batch
    new = table.table.current()[1]
    assert sum(old[part] != new[part] for part in new) == 1
    assert {row["id"]: row["v"] for row in table.read().collect()} == {i: 7 if i == 5 else 1 for i in range(100)}


def test_catalogue_is_merged_into(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    files = spark.read.parquet(f"{source}/product_files.parquet")
    whole = bag(latest_versions(products.products(spark, source)).drop("_arrived_at").collect())
    for i, part in enumerate([files.where("hash(file_name) % 2 = 0"), files.where("hash(file_name) % 2 <> 0"), files]):
        part.write.parquet(str(tmp_path / f"in{i}" / "product_files.parquet"))
        merged = products.upsert_product_catalogue(spark, str(tmp_path / f"in{i}"), str(tmp_path / "catalogue"))
        assert (bag(merged.collect()) == whole) == (i > 0)
