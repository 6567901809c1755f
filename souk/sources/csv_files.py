"""Turn delivered CSV files with a header line into keyed log records.

Files name their own columns, in any order, so each is read by its header.
Quoted fields may hold commas, doubled quotes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.text import is_blank, ustrip

# Possessive, so that long fields need no backtracking.
QUOTED = r'"(?:[^"]++|"")*+"'
LINE = rf"(?:{QUOTED}|[^\r\n])++"
FIELD = rf",({QUOTED}|[^,]*+)"


def _fields(line: Column) -> Column:
    """Fields of a line without their quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return F.transform(found, lambda f: F.when(
        f.rlike(r'(?s)^".*"$') & (F.length(f) > 1),
        F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def csv_log_records(files: DataFrame, key_column: str, topic: str) -> DataFrame:
    """One log record per data line of ``files(file_name, body, arrived_at)``.

    ``value`` is a JSON object of the line's fields by the header's names,
    without empty ones; ``key`` is the trimmed ``key_column``, null if that is
    blank or absent.  ``position`` counts the file's data lines from 0.  Blank
    lines are skipped, fields beyond the header are dropped, and of columns
    with one name the first counts.  Null and empty bodies give no records."""
    lines = F.filter(F.regexp_extract_all("body", F.lit(LINE), F.lit(0)), lambda line: ~is_blank(line))
    names = F.transform(_fields(F.get("lines", F.lit(0))), lambda name: ustrip(name))
    rows = (files.withColumn("lines", lines).withColumn("names", names)
            .select("file_name", "arrived_at", "names",
                    F.posexplode(F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1)))).alias("position", "line"))
            .withColumn("fields", _fields(F.col("line"))))
    entries = F.transform("names", lambda name, i: F.struct(name.alias("key"), F.get("fields", i).alias("value")))
    given = F.filter(entries, lambda e, i: (F.array_position("names", e["key"]) == i + 1) & (e["value"] != ""))
    key = ustrip(F.get("fields", (F.array_position("names", F.lit(key_column)) - 1).cast("int")))
    return rows.select(F.when(key != "", key).alias("key"), F.to_json(F.map_from_entries(given)).alias("value"),
                       F.lit(topic).alias("topic"), F.col("arrived_at").alias("timestamp"), "file_name", "position")
