"""The banned-word list as of a time, and numbers that no field can hold.  All rows are made up for the tests."""

from pyspark.sql import functions as F

from souk.operators import wordlists as wl
from souk.sources.product_files import repair_price, repair_stock, repair_timestamp

FIELDS = "seq long, list_name string, action string, word string, timestamp string, source string, request_id string"


def listed(spark, edits, at):
    rows = [(seq, "products", action, "bad", time, None, None) for seq, action, time in edits]
    spans = wl.timed_entries(spark.createDataFrame(rows, FIELDS), wl.PRODUCTS)
    at = F.lit(at).cast("timestamp")
    return spans.where((F.col("valid_from_ts") <= at) & (F.col("valid_to_ts").isNull() | (at < F.col("valid_to_ts")))).count()


def test_an_edit_without_time_hides_no_later_one(spark):
    edits = [(1, "ADD", None), (2, "ADD", "2026-02-01T00:00:00Z")]
    assert listed(spark, edits, "2026-03-01") == 1


def test_a_late_edit_counts_once(spark):
    edits = [(1, "ADD", "2026-02-01T00:00:00Z"), (2, "REMOVE", "2026-02-20T00:00:00Z"), (3, "ADD", "2026-02-05T00:00:00Z")]
    assert [listed(spark, edits, f"2026-02-{day:02}") for day in (1, 10, 25)] == [1, 1, 1]
    assert listed(spark, edits[:2], "2026-02-25") == 0


def test_many_edits_of_one_word(spark):
    """Adds and removals of one word whose times and numbers run in different orders."""
    day = [f"2026-02-{1 + i // 4000:02}T{i // 3600 % 24:02}:{i // 60 % 60:02}:{i % 60:02}Z" for i in range(100_000)]
    edits = [(i * 7 % 100_003, "REMOVE" if i % 5 == 0 else "ADD", day[i]) for i in range(100_000)]
    at = "2026-02-20T12:00:00Z"
    known = [(seq, action) for seq, action, time in edits if time <= at]
    assert listed(spark, edits, at) == (max(known)[1] == "ADD")


def test_outsized_numbers_stop_no_job(spark):
    bodies = ['{"stock": 99999999999, "created_at": 1e30, "price": "12.5d"}',
              '{"stock": "7", "created_at": "99999999999999999999999", "price": "12.5"}']
    rec = F.parse_json("body")
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        repair_stock(rec)["available"].alias("stock"), repair_price(rec)["amount"].alias("price"),
        repair_timestamp(rec, "created_at", 5).alias("created")).collect()
    assert [r["stock"] for r in rows] == [0, 7] and [r["price"] for r in rows] == [0.0, 12.5]
