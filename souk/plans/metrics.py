"""Jobs over broker metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import metrics as M
from souk.operators.bean_names import relabel
from souk.plans.common import table

ALERT_ORIGIN = "2026-03-14 00:00:00"
STEP_S = 15


def relabel_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with metric names, labels and types."""
    return relabel(table(spark, tables_dir, "metric_samples"))


def _last_k(samples: DataFrame) -> int:
    """Index of the last grid time at or before the last sample."""
    o = F.unix_micros(F.lit(ALERT_ORIGIN).cast("timestamp"))
    row = samples.agg(F.floor((F.unix_micros(F.max("ts")) - o) / F.lit(STEP_S * 1_000_000)).alias("k")).first()
    return int(row["k"]) if row is not None and row["k"] is not None else -1


def under_replication_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firing runs of the under-replicated-partitions rule."""
    samples = table(spark, tables_dir, "metric_samples")
    return M.alert_runs(samples, M.UNDER_REPLICATED_BEAN, ALERT_ORIGIN, _last_k(samples), STEP_S, 300, 60)


def alert_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices the router sends for those alerts."""
    samples = table(spark, tables_dir, "metric_samples")
    last_k = _last_k(samples)
    alerts = M.alert_runs(samples, M.UNDER_REPLICATED_BEAN, ALERT_ORIGIN, last_k, STEP_S, 300, 60)
    last_eval = F.timestamp_micros(F.unix_micros(F.lit(ALERT_ORIGIN).cast("timestamp")) + last_k * STEP_S * 1_000_000)
    return M.notifications(alerts, last_eval)


def counter_increase_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly increase of every broker counter per instance."""
    return M.counter_increases(table(spark, tables_dir, "metric_samples"))
