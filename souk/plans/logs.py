"""Jobs over the keyed message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import logs as L
from souk.operators.lake import compact_lake, lake_table, write_lake
from souk.plans.common import table
from souk.session import new_work_dir
from souk.sources.appends import append_new, write_apart
from souk.sources.csv_files import csv_log_records

LAKE_TOPICS = ["shop-clear", "client-searches"]
FAN_OUT_TARGETS = ["requests-audit", "requests-archive"]


def log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "log_records")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log(spark, tables_dir).filter(F.col("topic") == "requests")


def decode_log_values(spark: SparkSession, tables_dir: str, decoded_root: str | None = None) -> DataFrame:
    """Typed request messages with status; rejects keep readable raw forms.

    Rejects go to the table ``rejected`` under ``decoded_root``, all others to ``decoded``."""
    rejected = F.col("status") == "rejected"
    return write_apart(L.decode_values(requests(spark, tables_dir)), decoded_root or new_work_dir(spark, "decoded"),
                       {"decoded": ~rejected, "rejected": rejected}, ["topic", "partition", "offset"]).drop("topic")


def describe_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key text, size, time text and a 500-character preview per record."""
    return L.describe(log(spark, tables_dir))


def flag_failed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded requests flagged failed when the content mentions 'error'."""
    return L.flag_failed(L.decode_values(requests(spark, tables_dir)))


def request_batch_outcomes(spark: SparkSession, tables_dir: str, batches_root: str | None = None) -> DataFrame:
    """Batches of ten per partition: processed, failed and next offset.

    With the same ``batches_root`` a later run goes on from the last committed batch."""
    decoded = L.decode_values(requests(spark, tables_dir))
    failed = (F.col("status") != "ok") | F.coalesce(F.lower("content").contains("error"), F.lit(False))
    return L.process_batches(decoded, failed, batches_root or new_work_dir(spark, "batches"), 10)


def mirror_topics(spark: SparkSession, tables_dir: str, mirror_root: str | None = None) -> DataFrame:
    """Allowed topics copied under the 'primary.' prefix; a mirror that exists gets only what it lacks."""
    return append_new(L.mirror(log(spark, tables_dir)), mirror_root or new_work_dir(spark, "mirror"), L.RECORD)


def fan_out_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request record sent to the audit and archive topics."""
    return L.fan_out(requests(spark, tables_dir), FAN_OUT_TARGETS)


def compact_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value per key in each topic partition, tombstoned keys removed."""
    return L.compact(log(spark, tables_dir))


def retain_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records within 7 days of 2026-04-01 and 1,000,000 bytes per partition."""
    now = F.lit("2026-04-01 00:00:00").cast("timestamp")
    return L.retain(log(spark, tables_dir), now, "7 DAYS", 1_000_000)


def partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low, high, span and records per partition, with topic totals."""
    return L.partition_offsets(log(spark, tables_dir))


def sample_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the first 100 records per partition of the client-search topic,
    then count and sample those of its most frequent key."""
    rows = log(spark, tables_dir).filter(F.col("topic") == "client-searches")
    top = L.most_frequent_key(rows).first()
    key = bytes(top["client_key"]) if top is not None else b""
    return L.sample(rows, key, 100, 10)


def read_topics_from_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests from offset low+100 of partition 0, everything else from the
    earliest record."""
    rows = log(spark, tables_dir)
    starts = (rows.filter((F.col("topic") == "requests") & (F.col("partition") == 0))
              .groupBy("topic", "partition").agg((F.min("offset") + 100).alias("start")))
    return L.from_positions(rows, ["requests", "cloud-messages"], starts)


def archive_topics_to_lake(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the chosen topics into a day-partitioned Parquet lake and return
    what the lake holds."""
    root = lake_root or new_work_dir(spark, "lake")
    return write_lake(L.lake_rows(log(spark, tables_dir), LAKE_TOPICS), root, 1000)


def compact_lake_files(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Archive the lake, then merge each day's many small files into few large ones.

    Each topic's day is replaced as a whole.  Returns its records and its files before and after."""
    root = lake_root or new_work_dir(spark, "lake")
    rows = archive_topics_to_lake(spark, tables_dir, root)
    return compact_lake(lake_table(spark, root, rows.schema), 100_000)


def read_lake_days(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Archive the lake, then read client searches of 2026-03-10..16 from it
    (only those day folders are scanned)."""
    lake = archive_topics_to_lake(spark, tables_dir, lake_root)
    day = F.make_date("year", "month", "day")
    return (lake.filter((F.col("topic") == "client-searches")
                        & (day >= F.lit("2026-03-10").cast("date")) & (day <= F.lit("2026-03-16").cast("date")))
            .select("topic", "partition", "offset", "key", "value", "timestamp"))


def publish_search_documents(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Accepted products from the log as search documents, each added once to ``documents`` under ``store_root``.

    Records whose value can't be read go to ``failures``."""
    root = store_root or new_work_dir(spark, "search-documents")
    documents, failures = L.search_documents(log(spark, tables_dir))
    append_new(failures, f"{root}/failures", ["doc_id"])
    return append_new(documents, f"{root}/documents", ["doc_id"])


def csv_people_to_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person of the delivered CSV files as a JSON record keyed by their id."""
    return csv_log_records(table(spark, tables_dir, "people_files"), "id", "people")
