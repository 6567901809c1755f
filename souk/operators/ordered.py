"""Scans over an order within groups, without a hot group stalling a task.

A window ``partitionBy(group).orderBy(...)`` sends each group to one task,
so one client or one log partition holding a third of the rows becomes a
third of the work in a single task; a window without ``partitionBy`` is one
task for everything.  These helpers range-partition the rows on
``(group..., order...)`` instead, which splits a large group over several
contiguous ranges.  Each range is finished in parallel; what crosses a
range boundary (a count, a sum, a last value) comes from a summary with one
row per (range, group), prefixed with a small window over ranges.

The caller's order columns must make the order total within a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.session import written

_PART = "_range_part"


def _ranged(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """The rows with the number of their range, written once.

    Summaries and rows read the same table, so a range means the same to both.
    Two runs of one plan could draw different boundaries."""
    return written(df.repartitionByRange(*group, *order).withColumn(_PART, F.spark_partition_id()), "ranges")


def _local(group: list[str], order: list[str]) -> Window:
    return Window.partitionBy(_PART, *group).orderBy(*order)


def _over_parts(group: list[str]) -> Window:
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    return w.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)


def _attach(ranged: DataFrame, summary: DataFrame, group: list[str]) -> DataFrame:
    keys = [_PART, *group]
    return ranged.join(summary, keys, "left")


def row_number_within(df: DataFrame, order: list[str], name: str = "row_number",
                      group: list[str] | None = None) -> DataFrame:
    """1-based row number over ``order`` within ``group`` (whole table when
    no group)."""
    group = list(group or [])
    ranged = _ranged(df, group, order)
    counts = ranged.groupBy(_PART, *group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(_PART, *group, F.coalesce(F.sum("_n").over(_over_parts(group)), F.lit(0)).alias("_off"))
    out = _attach(ranged, offsets, group)
    return (out.withColumn(name, (F.col("_off") + F.row_number().over(_local(group, order))).cast("long"))
            .drop(_PART, "_off"))


def global_row_number(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """1-based row number over one total order of the whole table."""
    return row_number_within(df, order, name)


def running_sum_within(df: DataFrame, order: list[str], value: str, name: str,
                       group: list[str] | None = None, include_current: bool = True) -> DataFrame:
    """Running sum of ``value`` over ``order`` within ``group``."""
    group = list(group or [])
    ranged = _ranged(df, group, order)
    sums = ranged.groupBy(_PART, *group).agg(F.sum(value).alias("_s"))
    before = sums.select(_PART, *group, F.coalesce(F.sum("_s").over(_over_parts(group)), F.lit(0)).alias("_b"))
    frame_end = Window.currentRow if include_current else -1
    local = F.coalesce(F.sum(value).over(_local(group, order).rowsBetween(Window.unboundedPreceding, frame_end)),
                       F.lit(0))
    out = _attach(ranged, before, group)
    return out.withColumn(name, F.col("_b") + local).drop(_PART, "_b")


def running_max_before(df: DataFrame, order: list[str], value: str, name: str,
                       group: list[str] | None = None) -> DataFrame:
    """Max of ``value`` over rows strictly earlier in the order (null first)."""
    group = list(group or [])
    ranged = _ranged(df, group, order)
    maxes = ranged.groupBy(_PART, *group).agg(F.max(value).alias("_m"))
    before = maxes.select(_PART, *group, F.max("_m").over(_over_parts(group)).alias("_b"))
    local = F.max(value).over(_local(group, order).rowsBetween(Window.unboundedPreceding, -1))
    out = _attach(ranged, before, group)
    return out.withColumn(name, _greatest_nullable(F.col("_b"), local)).drop(_PART, "_b")


def previous_within(df: DataFrame, order: list[str], value: str, name: str,
                    group: list[str] | None = None) -> DataFrame:
    """``value`` of the previous row in the order within ``group`` (null for
    the group's first row)."""
    group = list(group or [])
    ranged = _ranged(df, group, order)
    order_struct = F.struct(*[F.col(c) for c in order])
    lasts = ranged.groupBy(_PART, *group).agg(F.max_by(F.col(value), order_struct).alias("_l"))
    before = lasts.select(_PART, *group, F.lag("_l").over(
        (Window.partitionBy(*group) if group else Window.partitionBy()).orderBy(_PART)).alias("_b"))
    w = _local(group, order)
    out = _attach(ranged, before, group)
    first = F.row_number().over(w) == 1
    return (out.withColumn(name, F.when(first, F.col("_b")).otherwise(F.lag(value).over(w)))
            .drop(_PART, "_b"))


def last_known(df: DataFrame, order: list[str], value: str, name: str, group: list[str] | None = None) -> DataFrame:
    """The latest non-null ``value`` at or before each row in the order within ``group``: an as-of join.

    Put the rows that carry a value and those that ask into one table."""
    group = list(group or [])
    ranged = _ranged(df, group, order)
    carried = F.when(F.col(value).isNotNull(), F.struct(*order))
    lasts = ranged.groupBy(_PART, *group).agg(F.max_by(F.col(value), carried).alias("_l"))
    before = lasts.select(_PART, *group, F.last("_l", ignorenulls=True).over(_over_parts(group)).alias("_b"))
    local = F.last(value, ignorenulls=True).over(_local(group, order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return _attach(ranged, before, group).withColumn(name, F.coalesce(local, F.col("_b"))).drop(_PART, "_b")


def _greatest_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.greatest(a, b))
