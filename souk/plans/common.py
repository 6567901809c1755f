"""Shared plumbing of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.sources.tables import read_table

# Processing time the feed repair uses for empty or unreadable time text.
FEED_NOW_MS = 1775001600000  # 2026-04-01T00:00:00Z


def prepare(spark: SparkSession) -> None:
    """All jobs are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, name)
