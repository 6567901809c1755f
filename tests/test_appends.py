"""Jobs that are run again, or after a stop, neither lose nor repeat a row."""

import shutil

import pytest
from pyspark.sql import functions as F
from souk.plans import logs, products
from souk.sources.appends import append_new, commit_run, committed_rows


@pytest.mark.parametrize("job", [logs.archive_topics_to_lake, logs.mirror_topics, logs.request_batch_outcomes,
                                 products.ingest_product_files])
def test_second_run_adds_nothing(spark, sf0001, tmp_path, job):
    first = job(spark, sf0001, str(tmp_path / "held"))
    before = first.count()
    second = job(spark, sf0001, str(tmp_path / "held"))
    assert before > 0 and second.count() == before
    keys = second.columns if "specifications" not in second.columns else ["_source_file", "position"]
    assert second.select(keys).distinct().count() == before


def test_only_new_keys_are_added(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(10).select("id", F.lit("a").alias("day"))
    assert append_new(rows.where("id < 4"), path, ["id"], ["day"]).count() == 4
    assert sorted(r["id"] for r in append_new(rows, path, ["id"], ["day"]).collect()) == list(range(10))


def test_uncommitted_run_is_not_read(spark, tmp_path):
    root, rows = str(tmp_path / "runs"), spark.range(3)
    assert committed_rows(spark, root, rows.schema).count() == 0
    assert commit_run(rows, root).count() == 3
    run = next((tmp_path / "runs" / "rows").glob("run=*"))
    shutil.copytree(run, run.with_name("run=stopped"))
    assert committed_rows(spark, root, rows.schema).count() == 3
