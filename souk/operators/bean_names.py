"""Metric names, labels and types for samples that are named by management beans.

A bean reads ``domain<key=value, key=value><path>attribute``.  It is taken
apart once; the domain, the properties that tell what is measured and the
attribute make the metric's name, and every other property becomes a label.
Ordered rules say which properties those are, the type and the unit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEAN = r"^([^<>]+)<([^<>]*)><([^<>]*)>([^<>]+)$"
PROPERTY = r"([^=,\s]+)=([^,]*)"


@dataclass(frozen=True)
class NamingRule:
    """How to report the beans in which ``pattern`` is found.

    ``named_by`` lists the properties that belong to the metric's name,
    ``suffix`` ends the name and ``scale`` multiplies the value.  With
    ``metric`` the name is that text instead."""

    pattern: str
    type: str = "GAUGE"
    named_by: tuple[str, ...] = ("type", "name")
    suffix: str = ""
    scale: float = 1.0
    metric: str | None = None


# The first rule that fits a bean counts.  The Java runtime tells its pools and collectors apart by name.
STANDARD_RULES = (
    NamingRule(r"^java\.lang<.*>CollectionTime$", "COUNTER", ("type",), "_seconds_total", 0.001),
    NamingRule(r"^java\.lang<.*>CollectionCount$", "COUNTER", ("type",), "_total"),
    NamingRule(r"^java\.lang<", named_by=("type",)),
    NamingRule(r"><>Count$", "COUNTER", suffix="_total"),
    NamingRule(""),
)


def snake_case(name: Column) -> Column:
    """``BytesInPerSec`` and ``bytes-in per.sec`` both as ``bytes_in_per_sec``."""
    parted = F.regexp_replace(name, r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_")
    return F.regexp_replace(F.regexp_replace(F.lower(parted), "[^a-z0-9]+", "_"), "^_|_$", "")


def _first_of_each_key(entries: Column) -> Column:
    keys = F.transform(entries, lambda e: e["key"])
    return F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)


def _entry(key: Column, value: Column) -> Column:
    return F.struct(key.alias("key"), value.alias("value"))


def relabel(samples: DataFrame, rules: Sequence[NamingRule] = STANDARD_RULES) -> DataFrame:
    """``samples(instance, job, bean, ts, value)`` with ``metric``, ``labels``, ``type`` and the ``rule``'s index.

    Labels are ``instance``, ``job`` and the bean's remaining properties,
    with lower-case keys; of equal keys the first stays.  Null beans, texts
    that are no bean and beans that no rule fits are left out."""
    bean = F.col("bean")
    part = lambda i: F.regexp_extract(bean, BEAN, i)
    found = lambda i: F.regexp_extract_all(F.col("_properties"), F.lit(PROPERTY), F.lit(i))
    fitting = F.coalesce(*[F.when(bean.rlike(r.pattern), F.lit(i)) for i, r in enumerate(rules)])
    rows = (samples.where(bean.rlike(BEAN)).withColumn("rule", fitting).where("rule is not null")
            .withColumn("_properties", part(2))
            .withColumn("_properties", _first_of_each_key(F.zip_with(found(1), found(2), _entry))))

    def by_rule(value) -> Column:
        return F.coalesce(*[F.when(F.col("rule") == i, value(r)) for i, r in enumerate(rules)])

    naming = by_rule(lambda r: F.array(*map(F.lit, r.named_by)).cast("array<string>"))
    named = F.flatten(F.transform(naming, lambda key: F.transform(
        F.filter("_properties", lambda e: e["key"] == key), lambda e: e["value"])))
    attribute = F.when(~part(4).isin("Value", "Count"), part(4))
    derived = snake_case(F.concat_ws("_", part(1), named, F.nullif(part(3), F.lit("")), attribute))
    others = F.transform(F.filter("_properties", lambda e: ~F.array_contains(naming, e["key"])),
                         lambda e: _entry(F.lower(e["key"]), e["value"]))
    own = F.array(*[_entry(F.lit(c), F.col(c)) for c in ("instance", "job")])
    return rows.select(
        "instance", "job", "bean", "ts", (F.col("value") * by_rule(lambda r: F.lit(r.scale))).alias("value"),
        F.coalesce(by_rule(lambda r: F.lit(r.metric).cast("string")),
                   F.concat(derived, by_rule(lambda r: F.lit(r.suffix)))).alias("metric"),
        F.map_from_entries(_first_of_each_key(F.concat(own, others))).alias("labels"),
        by_rule(lambda r: F.lit(r.type)).alias("type"), "rule")
