"""Helpers over Spark's VARIANT type for loosely typed JSON values.

A key that is absent from a JSON object reads as SQL NULL, while a JSON null
reads as a variant null; ``kind`` tells the two apart together with the
value's type, which the repair rules depend on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vget(v: Column, path: str) -> Column:
    """Sub-value at ``path`` as VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """'absent', 'null', 'object', 'array', 'string', 'boolean' or 'number'."""
    t = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit("absent"))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def as_text(v: Column) -> Column:
    """A scalar as text (numbers in their JSON form); null for JSON null."""
    return F.try_variant_get(v, "$", "string")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
