"""Jobs over the product feed: ingest, repair, validate, encode, catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import products as P
from souk.plans.common import FEED_NOW_MS, table
from souk.schemas import PRODUCT_FIELDS
from souk.session import new_work_dir, written
from souk.sources.appends import append_new, held_rows, write_apart
from souk.sources.versions import KeyedTable
from souk.sources.product_files import read_products, records_per_file, unreadable_files


def products(spark: SparkSession, tables_dir: str, now_ms: int = FEED_NOW_MS) -> DataFrame:
    """Repaired records of all counted feed files (with ``_arrived_at``)."""
    return read_products(table(spark, tables_dir, "product_files"), now_ms)


def ingest_product_files(spark: SparkSession, tables_dir: str, ingest_root: str | None = None) -> DataFrame:
    """Every record of every counted feed file, repaired into the product schema.

    Writes the tables ``products``, ``quarantine`` (unreadable files and why)
    and last ``manifest`` under ``ingest_root``.  A file in the manifest is done;
    a run that was stopped is run again and adds only what is missing."""
    root = ingest_root or new_work_dir(spark, "ingest")
    files = table(spark, tables_dir, "product_files")
    done = held_rows(spark, f"{root}/manifest", manifest(files).schema).select(F.col("original_file").alias("file_name"))
    new = files.join(done, "file_name", "left_anti")
    records = read_products(new, FEED_NOW_MS).select(*PRODUCT_FIELDS, "_source_file", "position")
    ingested = append_new(records, f"{root}/products", ["_source_file", "position"])
    append_new(unreadable_files(new), f"{root}/quarantine", ["file_name"])
    append_new(manifest(new), f"{root}/manifest", ["original_file"])
    return ingested


def normalize_product_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price, stock, tags, images and specifications in their fixed shapes."""
    return products(spark, tables_dir).select("_source_file", "position", "product_id", "price", "stock",
                                              "tags", "images", "specifications")


def normalize_product_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """created_at and updated_at as epoch milliseconds."""
    return products(spark, tables_dir).select("_source_file", "position", "product_id", "created_at", "updated_at")


def manifest(files: DataFrame) -> DataFrame:
    return records_per_file(files).select(
        F.col("file_name").alias("original_file"), F.col("records").alias("records_published"), "status",
        F.lit("shop-raw").alias("topic"), F.lit("json").alias("format"), F.current_timestamp().alias("processed_at"))


def product_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counted file: records published, parse status, topic and time."""
    return manifest(table(spark, tables_dir, "product_files"))


def validate_product_contract(spark: SparkSession, tables_dir: str, checked_root: str | None = None) -> DataFrame:
    """Valid flag and missing-field reasons per record.

    Whole records go to the tables ``valid`` and ``rejected`` under ``checked_root``."""
    outputs = {"valid": F.col("valid"), "rejected": ~F.col("valid")}
    return write_apart(P.validate(products(spark, tables_dir)), checked_root or new_work_dir(spark, "checked-products"), outputs,
                       ["_source_file", "position"]).select("_source_file", "position", "product_id", "valid", "reasons")


def keyed_product_log(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Records as JSON values keyed by product id over three partitions, added to the log at ``log_path``."""
    log = P.keyed_log(products(spark, tables_dir)).select("key", "value", "partition", "offset", "_source_file", "position")
    return append_new(log, log_path or new_work_dir(spark, "product-log"), ["_source_file", "position"])


def upsert_product_catalogue(spark: SparkSession, tables_dir: str, catalogue_root: str | None = None) -> DataFrame:
    """Latest version of each product id, merged into the catalogue at ``catalogue_root``.

    Only the hash buckets of the delivered products are rewritten.  Products that
    these files do not name stay; files that come again, or late, change nothing
    that a later version decides."""
    new = written(P.latest_versions(products(spark, tables_dir)), "latest-products")
    catalogue = KeyedTable(spark, catalogue_root or new_work_dir(spark, "catalogue"), new.schema, "product_id")
    catalogue.merge(new, P.latest_versions)
    return catalogue.read().drop("_arrived_at")


def product_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price summary per category and currency over the current catalogue."""
    return P.price_stats(P.latest_versions(products(spark, tables_dir)))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of price per category."""
    return P.price_quantiles(products(spark, tables_dir))
