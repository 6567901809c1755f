"""Jobs write what they keep and what they set aside, each record once, also when a run was stopped."""

from pyspark.sql import functions as F

from souk.plans import logs, moderation, products
from tests.rows import bag


def test_gate_writes_its_outputs_and_goes_on_after_a_stop(spark, sf0001, tmp_path, monkeypatch):
    root, add = str(tmp_path / "gate"), moderation.append_new

    def stop(rows, path, keys):
        if path.endswith("held"):
            raise InterruptedError
        return add(rows, path, keys)

    monkeypatch.setattr(moderation, "append_new", stop)
    try:
        moderation.moderate_product_feed(spark, sf0001, root)
    except InterruptedError:
        monkeypatch.setattr(moderation, "append_new", add)
    moderation.moderate_product_feed(spark, sf0001, root)
    verdicts = moderation.moderate_product_feed(spark, sf0001, root).collect()
    accepted, held, totals = (spark.read.parquet(f"{root}/{name}") for name in ("accepted", "held", "totals"))
    record = ["_source_file", "position"]
    assert bag(accepted.select(record).collect()) == bag((r[0], r[1]) for r in verdicts if r["verdict"] == "accepted")
    assert bag(held.select(*record, "verdict").collect()) == bag((r[0], r[1], r["verdict"]) for r in verdicts if r["verdict"] != "accepted")
    assert held.where("verdict = 'rejected' and size(banned_words_found) = 0").isEmpty() and not held.isEmpty()
    assert [r["total"] for r in totals.collect()] == [len(verdicts)] * 2


def test_valid_and_rejected_records_are_the_input(spark, sf0001, tmp_path):
    for _ in range(2):
        checked = products.validate_product_contract(spark, sf0001, str(tmp_path)).collect()
    for name, valid in (("valid", True), ("rejected", False)):
        rows = spark.read.parquet(str(tmp_path / name)).select("_source_file", "position", "product_id", "valid", "reasons").collect()
        assert rows and bag(rows) == bag(r for r in checked if r["valid"] == valid)


def test_unreadable_log_values_are_set_aside(spark, sf0001, tmp_path):
    for _ in range(2):
        decoded = logs.decode_log_values(spark, sf0001, str(tmp_path / "d"))
        documents = logs.publish_search_documents(spark, sf0001, str(tmp_path / "s"))
    rejected = spark.read.parquet(str(tmp_path / "d" / "rejected"))
    assert rejected.count() == decoded.where("status = 'rejected'").count() > 0
    failures = spark.read.parquet(str(tmp_path / "s" / "failures"))
    values = logs.log(spark, sf0001).where((F.col("topic") == "shop-clear") & F.col("value").isNotNull()).count()
    assert documents.count() + failures.count() == values
