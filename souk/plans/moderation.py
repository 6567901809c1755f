"""Jobs of the product banned-word gate and its word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.functions.text import norm_key, is_blank
from souk.operators import products as P
from souk.operators import wordlists as wl
from souk.plans.common import table
from souk.plans.products import products
from souk.session import new_work_dir, written
from souk.sources.appends import append_new, held_rows

VERDICT_COLUMNS = ["_source_file", "position", "product_id", "verdict", "profanity_count", "banned_words_found",
                   "original_description", "filtered_description"]
SCAN_COLUMNS = ["_source_file", "position", "product_id", "has_profanity", "profanity_count", "banned_words_found"]


def updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "word_updates")


def product_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active product words with the metadata of their activating add."""
    return wl.current_list(updates(spark, tables_dir), wl.PRODUCTS)


def chat_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active chat words with the seq of their activating add."""
    return wl.current_list(updates(spark, tables_dir), wl.CHAT).select("word", "added_seq", "position")


def word_list_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every word of both lists."""
    u = updates(spark, tables_dir)
    return wl.list_intervals(u, wl.PRODUCTS).unionByName(wl.list_intervals(u, wl.CHAT))


def plan_word_list_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list API's status code for each product list edit."""
    return wl.plan_edits(updates(spark, tables_dir))


def bulk_add_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added and skipped words per bulk add request."""
    return wl.bulk_add_outcomes(updates(spark, tables_dir))


def clear_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The removals that empty the product list, under one request id."""
    import uuid
    active = product_word_list(spark, tables_dir)
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return (wl.clear_list_edits(active, f"clear-{uuid.uuid4()}", "")
            .withColumn("timestamp", now))


def check_search_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct searched word: banned or not, since when, how often."""
    req = table(spark, tables_dir, "client_requests")
    words = (req.select("request_id", F.explode("search_words").alias("w"))
             .filter(~is_blank("w")).select("request_id", norm_key("w").alias("word")).distinct())
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("searches"))
    active = product_word_list(spark, tables_dir).select("word", "added_seq", "added_timestamp")
    return (counts.join(active, "word", "left")
            .select("word", F.col("added_seq").isNotNull().alias("is_banned"), "added_seq", "added_timestamp",
                    "searches"))


def scanned_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records scanned against the final product list."""
    return P.scan_products(products(spark, tables_dir), P.current_entries(updates(spark, tables_dir)))


def scanned_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records scanned against the list in force at their arrival."""
    return P.scan_products(products(spark, tables_dir), P.interval_entries(updates(spark, tables_dir)),
                           as_of=F.col("_arrived_at"))


def scan_product_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-word hits of the final list in each description."""
    s = scanned_current(spark, tables_dir)
    return s.select("_source_file", "position", "product_id", F.col("desc_scan.*")).select(*SCAN_COLUMNS)


def scan_product_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact and whole-word hits of the final list in each record's tags."""
    s = scanned_current(spark, tables_dir)
    return s.select("_source_file", "position", "product_id", F.col("tag_scan.*")).select(*SCAN_COLUMNS)


def moderate_product_feed(spark: SparkSession, tables_dir: str, gate_root: str | None = None) -> DataFrame:
    """Gate verdict of each record against the list in force at its arrival.

    Writes the tables ``accepted``, ``held`` (the others, and why), ``verdicts`` and
    last ``totals``, a row for each run, under ``gate_root``.  A record in
    ``verdicts`` is done: a later run, also after a stop, judges only the others."""
    root, record = gate_root or new_work_dir(spark, "gate"), ["_source_file", "position"]
    edits, done = updates(spark, tables_dir), held_rows(spark, f"{root}/verdicts", StructType().add(record[0], "string").add(record[1], "integer"))
    new = products(spark, tables_dir).join(done, record, "left_anti")
    gated = written(P.gate_products(P.scan_products(new, P.interval_entries(edits), as_of=F.col("_arrived_at"))), "judged")
    append_new(P.accepted_records(gated), f"{root}/accepted", record)
    append_new(P.held_back(gated), f"{root}/held", record)
    verdicts = append_new(gated.select(*VERDICT_COLUMNS), f"{root}/verdicts", record)
    totals = P.moderation_totals(verdicts, wl.current_list(edits, wl.PRODUCTS, with_position=False))
    totals.withColumn("judged_at", F.current_timestamp()).write.mode("append").parquet(f"{root}/totals")
    return verdicts


def moderate_products_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate verdict of each record against the final list."""
    return P.gate_products(scanned_current(spark, tables_dir)).select(*VERDICT_COLUMNS)


def accepted_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the gate accepted at arrival, with all product fields."""
    return P.gate_products(scanned_as_of(spark, tables_dir)).filter(F.col("verdict") == "accepted")


def mask_product_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked description and tags per record, and whether it would pass."""
    return P.mask_products(scanned_current(spark, tables_dir)).select(
        "_source_file", "position", "product_id", "filtered_description", "filtered_tags", "would_be_accepted")


def product_moderation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A readable per-record moderation report against the final list."""
    return P.moderation_report(P.mask_products(scanned_current(spark, tables_dir)))


def moderation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the gate and the size of the current list."""
    verdicts = P.gate_products(scanned_as_of(spark, tables_dir))
    return P.moderation_totals(verdicts, product_word_list(spark, tables_dir))


def banned_word_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active word: records it would block and total occurrences."""
    return P.word_hit_counts(scanned_current(spark, tables_dir), product_word_list(spark, tables_dir))
