"""Broker metric samples: the under-replication alert rule, its
notifications and counter increases.

The alert is evaluated on a fixed grid (every ``step`` from an origin).  A
sample is the latest value of its series for the grid times in
``[ts, ts + lookback)``; each sample is expanded to those at most
``lookback / step`` grid points, and the latest sample per (series, grid
point) is a ``max_by`` aggregate.  Runs of holding grid points are found
with a distributed row number (gaps and islands), never a single-task
window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.ordered import global_row_number

UNDER_REPLICATED_BEAN = "kafka.server<type=ReplicaManager, name=UnderReplicatedPartitions><>Value"


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def series_on_grid(samples: DataFrame, origin: str, step_s: int, lookback_s: int, first: int, last: int) -> DataFrame:
    """Latest non-NaN value per (instance, grid index from ``first`` to ``last``) over the lookback."""
    o = _micros(F.lit(origin).cast("timestamp"))
    step = step_s * 1_000_000
    ts = _micros(F.col("ts"))
    k_lo = F.greatest(F.ceil((ts - o) / F.lit(step)), F.lit(first)).cast("long")
    k_hi = F.least(F.floor((ts + lookback_s * 1_000_000 - 1 - o) / F.lit(step)), F.lit(last)).cast("long")
    rows = (samples.filter(~F.isnan("value") & F.col("value").isNotNull())
            .withColumn("_lo", k_lo).withColumn("_hi", k_hi).filter(F.col("_lo") <= F.col("_hi"))
            .withColumn("k", F.explode(F.sequence("_lo", "_hi"))))
    return rows.groupBy("instance", "k").agg(F.max_by("value", "ts").alias("value"))


def holding_points(samples: DataFrame, bean: str, origin: str, first_k: int, last_k: int, step_s: int = 15,
                   lookback_s: int = 300) -> DataFrame:
    """Grid indexes at which the summed gauge is above zero, and the sum."""
    series = series_on_grid(samples.filter(F.col("bean") == bean), origin, step_s, lookback_s, first_k, last_k)
    return series.groupBy("k").agg(F.sum("value").alias("v")).filter(F.col("v") > 0)


def runs(points: DataFrame, origin: str, last_k: int, step_s: int = 15, hold_s: int = 60,
         alertname: str = "KafkaUnderReplicatedPartitions") -> DataFrame:
    """Runs of neighbouring ``holding_points``; one row per run that lasts at least ``hold_s``."""
    numbered = global_row_number(points, ["k"], "_rn")
    islands = (numbered.groupBy((F.col("k") - F.col("_rn")).alias("_island"))
               .agg(F.min("k").alias("k0"), F.max("k").alias("k1"), F.max("v").alias("max_value")))
    hold_steps = -(-hold_s // step_s)
    o = F.lit(origin).cast("timestamp")

    def at(k: Column) -> Column:
        return F.timestamp_micros(_micros(o) + k * (step_s * 1_000_000))

    fired = islands.filter(F.col("k1") >= F.col("k0") + hold_steps)
    return fired.select(
        F.lit(alertname).alias("alertname"), at(F.col("k0")).alias("active_at"),
        at(F.col("k0") + hold_steps).alias("fired_at"),
        F.when(F.col("k1") < last_k, at(F.col("k1") + 1)).alias("resolved_at"),
        F.col("max_value").cast("double").alias("max_value"))


def alert_runs(samples: DataFrame, bean: str, origin: str, last_k: int, step_s: int = 15,
               lookback_s: int = 300, hold_s: int = 60) -> DataFrame:
    """Alerts of the rule over all samples."""
    return runs(holding_points(samples, bean, origin, 0, last_k, step_s, lookback_s), origin, last_k, step_s, hold_s)


def notifications(alerts: DataFrame, last_eval: Column, group_wait_s: int = 10,
                  repeat_s: int = 3600) -> DataFrame:
    """Firing notices after the group wait and then every ``repeat_s`` while
    firing; one resolved notice at resolution."""
    first = F.col("fired_at") + F.expr(f"INTERVAL {group_wait_s} SECONDS")
    end = F.coalesce(F.col("resolved_at") - F.expr("INTERVAL 1 MICROSECOND"), last_eval)
    repeats = F.floor((_micros(end) - _micros(first)) / F.lit(repeat_s * 1_000_000)).cast("int")
    firing = alerts.select(
        "alertname", "active_at", F.lit("firing").alias("kind"),
        F.explode(F.transform(F.sequence(F.lit(0), F.greatest(repeats, F.lit(0))),
                              lambda j: first + F.make_interval(secs=j * repeat_s))).alias("notify_at"))
    resolved = alerts.filter(F.col("resolved_at").isNotNull()).select(
        "alertname", "active_at", F.lit("resolved").alias("kind"), F.col("resolved_at").alias("notify_at"))
    return firing.unionByName(resolved)


def counter_increases(samples: DataFrame) -> DataFrame:
    """Hourly increase per counter series, a drop counted as a reset."""
    rows = (samples.filter(F.col("bean").endswith("><>Count") & ~F.isnan("value") & F.col("value").isNotNull())
            .dropDuplicates(["instance", "bean", "ts"]))
    w = Window.partitionBy("instance", "bean").orderBy("ts")
    pairs = rows.withColumn("_prev", F.lag("value").over(w)).filter(F.col("_prev").isNotNull())
    inc = F.when(F.col("value") >= F.col("_prev"), F.col("value") - F.col("_prev")).otherwise(F.col("value"))
    return (pairs.groupBy("instance", "bean", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.sum(inc).alias("increase"), F.count(F.lit(1)).alias("pairs")))
