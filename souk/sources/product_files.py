"""Product feed files: which files count, how a body splits into records,
and the publisher's repair of loosely typed fields into the product schema.

Files arrive as rows (file name, arrival time, body text).  A file counts
when its name ends in ``.json`` and the stem does not contain
``_processed``.  A body that is a JSON object is one record; a JSON array
yields its object items up to the first item that is not an object; any
other body (truncated, empty, scalar) yields nothing and the file is
reported as invalid.  Parsing uses Spark's VARIANT type, so the whole split
and repair runs as one projection in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.json import as_double, as_text, is_object, kind, vget
from souk.functions.text import ustrip
from souk.functions.times import parse_iso_utc
from souk.schemas import IMAGE, PRODUCT_FIELDS

PROCESSED_MARK = "_processed"
TEXT_FIELDS = ["product_id", "name", "description", "category", "brand", "sku", "index", "store_id"]
# Epoch values below this are seconds, at or above it milliseconds.
SECONDS_LIMIT = 10_000_000_000


def counted_files(files: DataFrame) -> DataFrame:
    """Feed files that are processed: ``*.json`` whose stem lacks the mark."""
    name = F.col("file_name")
    stem = F.regexp_replace(name, r"\.json$", "")
    return files.filter(name.endswith(".json") & ~stem.contains(PROCESSED_MARK))


def _records_of(body: Column) -> tuple[Column, Column]:
    """(parsed body, array of record variants) for a file body."""
    v = F.try_parse_json(body)
    arr = F.try_variant_get(v, "$", "array<variant>")
    flags = F.transform(arr, lambda x: is_object(x))
    first_bad = F.array_position(flags, False)
    objects = F.when(first_bad == 0, arr).otherwise(F.slice(arr, F.lit(1), F.greatest(first_bad - 1, F.lit(0))))
    records = (F.when(is_object(v), F.array(v))
               .when(arr.isNotNull(), objects)
               .otherwise(F.array().cast("array<variant>")))
    return v, records


def file_status(body: Column) -> Column:
    """'published' when the body is a JSON object or array, else 'invalid'."""
    v = F.try_parse_json(body)
    ok = is_object(v) | F.try_variant_get(v, "$", "array<variant>").isNotNull()
    return F.when(ok, F.lit("published")).otherwise(F.lit("invalid"))


def split_records(files: DataFrame) -> DataFrame:
    """One row per record of the counted files.

    Columns: ``rec`` (VARIANT), ``_source_file``, ``position`` (0-based index
    in the file) and ``_arrived_at`` (the file's arrival time).
    """
    _, records = _records_of(F.col("body"))
    return (counted_files(files)
            .select(F.col("file_name").alias("_source_file"),
                    F.col("arrived_at").alias("_arrived_at"),
                    F.posexplode(records).alias("position", "rec"))
            .withColumn("position", F.col("position").cast("int")))


def records_per_file(files: DataFrame) -> DataFrame:
    """Counted files with their record count and parse status."""
    _, records = _records_of(F.col("body"))
    return counted_files(files).select(
        "file_name", "arrived_at",
        F.size(records).cast("long").alias("records"),
        file_status(F.col("body")).alias("status"))


# ---------------------------------------------------------------- repairs

def _py_int(v: Column) -> Column:
    """Integer conversion as the publisher does it: numbers truncate toward
    zero, integer-valued text parses, anything else is null."""
    k = kind(v)
    text = ustrip(as_text(v))
    return (F.when(k.isin("number", "boolean"), F.try_variant_get(v, "$", "double").try_cast("long"))
            .when((k == "string") & text.rlike(r"^[+-]?\d+$"), text.try_cast("bigint"))
            .try_cast("int"))


def _py_float(v: Column) -> Column:
    """Float conversion: numbers and numeric text; anything else null."""
    k = kind(v)
    number = ustrip(as_text(v)).rlike(r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf(inity)?)$")
    return F.when(k.isin("number", "boolean") | ((k == "string") & number), as_double(v))


def repair_price(rec: Column) -> Column:
    p = vget(rec, "$.price")
    k = kind(p)
    amount_v = vget(p, "$.amount")
    currency_v = vget(p, "$.currency")
    obj = F.struct(
        F.when(amount_v.isNull(), F.lit(None).cast("double"))
         .otherwise(F.coalesce(_py_float(amount_v), F.lit(0.0))).alias("amount"),
        F.when(currency_v.isNull(), F.lit("USD")).otherwise(as_text(currency_v)).alias("currency"))
    scalar = F.struct(F.coalesce(_py_float(p), F.lit(0.0)).alias("amount"), F.lit("USD").alias("currency"))
    return F.when(k == "absent", F.lit(None)).when(k == "object", obj).otherwise(scalar)


def repair_stock(rec: Column) -> Column:
    s = vget(rec, "$.stock")
    k = kind(s)
    obj = F.struct(F.coalesce(_py_int(vget(s, "$.available")), F.lit(0)).alias("available"),
                   F.coalesce(_py_int(vget(s, "$.reserved")), F.lit(0)).alias("reserved"))
    scalar = F.struct(F.coalesce(_py_int(s), F.lit(0)).alias("available"), F.lit(0).alias("reserved"))
    return F.when(k == "absent", F.lit(None)).when(k == "object", obj).otherwise(scalar)


def repair_tags(rec: Column) -> Column:
    t = vget(rec, "$.tags")
    k = kind(t)
    items = F.transform(F.try_variant_get(t, "$", "array<variant>"), lambda x: as_text(x))
    return (F.when(k == "absent", F.lit(None).cast("array<string>"))
            .when(k == "array", items)
            .when(k == "string", F.array(as_text(t)))
            .otherwise(F.array().cast("array<string>")))


def repair_images(rec: Column) -> Column:
    i = vget(rec, "$.images")
    k = kind(i)
    items = F.transform(F.try_variant_get(i, "$", "array<variant>"),
                        lambda x: F.try_variant_get(x, "$", IMAGE.simpleString()))
    return (F.when(k == "absent", F.lit(None).cast(f"array<{IMAGE.simpleString()}>"))
            .when(k == "array", items)
            .otherwise(F.array().cast(f"array<{IMAGE.simpleString()}>")))


def repair_specifications(rec: Column) -> Column:
    s = vget(rec, "$.specifications")
    k = kind(s)
    values = F.transform_values(F.try_variant_get(s, "$", "map<string,variant>"), lambda _, x: as_text(x))
    return (F.when(k == "absent", F.lit(None).cast("map<string,string>"))
            .when(k == "object", values)
            .otherwise(F.create_map().cast("map<string,string>")))


def repair_timestamp(rec: Column, field: str, now_ms: int) -> Column:
    """Epoch milliseconds of a loosely typed time value.

    A number is truncated, then scaled from seconds when below 1e10.  Empty
    text gives ``now_ms``; numeric text is read as a double, scaled, then
    truncated; other text is ISO 8601 (UTC when zoneless) and unreadable
    text gives ``now_ms``.  Absent or JSON null stays null, and so does a number
    that no 64-bit count of milliseconds can hold.
    """
    v = vget(rec, f"$.{field}")
    k = kind(v)
    num = F.coalesce(F.try_variant_get(v, "$", "bigint"), F.try_variant_get(v, "$", "double").try_cast("long"))
    num_ms = F.when(num < SECONDS_LIMIT, F.try_multiply(num, F.lit(1000))).otherwise(num)
    text = as_text(v)
    text_num = text.try_cast("double")
    text_num_ms = F.when(text_num < SECONDS_LIMIT, text_num * 1000.0).otherwise(text_num).try_cast("long")
    iso_ms = F.unix_millis(parse_iso_utc(text))
    from_text = (F.when(text == "", F.lit(now_ms))
                 .when(text.rlike(r"^(\d+\.?\d*|\.\d+)$"), text_num_ms)
                 .otherwise(F.coalesce(iso_ms, F.lit(now_ms))))
    return (F.when(k.isin("number", "boolean"), num_ms)
            .when(k == "string", from_text)
            .cast("long"))


def repair_record(rec: Column, now_ms: int) -> list[Column]:
    """The product schema's fields of one record, repaired, in schema order."""
    cols = {f: as_text(vget(rec, f"$.{f}")).alias(f) for f in TEXT_FIELDS}
    cols["price"] = repair_price(rec).alias("price")
    cols["stock"] = repair_stock(rec).alias("stock")
    cols["tags"] = repair_tags(rec).alias("tags")
    cols["images"] = repair_images(rec).alias("images")
    cols["specifications"] = repair_specifications(rec).alias("specifications")
    cols["created_at"] = repair_timestamp(rec, "created_at", now_ms).alias("created_at")
    cols["updated_at"] = repair_timestamp(rec, "updated_at", now_ms).alias("updated_at")
    return [cols[f] for f in PRODUCT_FIELDS]


def read_products(files: DataFrame, now_ms: int) -> DataFrame:
    """Repaired product records of the counted feed files.

    Columns: the product schema, ``_source_file``, ``position`` and
    ``_arrived_at`` (kept for arrival-order work downstream).
    """
    recs = split_records(files)
    return recs.select(*repair_record(F.col("rec"), now_ms),
                       "_source_file", "position", "_arrived_at")


def unreadable_files(files: DataFrame) -> DataFrame:
    """Counted files that hold neither a JSON object nor an array, with the reason."""
    reason = F.when(F.trim("body") == "", F.lit("empty")).when(
        F.try_parse_json("body").isNull(), F.lit("invalid JSON")).otherwise(F.lit("no object or array"))
    return counted_files(files).where(file_status(F.col("body")) == "invalid").select(
        "file_name", "arrived_at", reason.alias("reason"), "body")
