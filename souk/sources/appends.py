"""Tables that grow with every run of a job, and hold each row once.

A run writes only rows whose key the table does not hold yet.  So a job that
was stopped, even while its files were put in place, is simply run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.session import written


def held_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What the table at ``path`` holds; nothing if it was never written."""
    try:
        return spark.read.schema(schema).parquet(path).select(schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new(rows: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = (),
               max_records_per_file: int = 0) -> DataFrame:
    """Add the rows with a new key to the table at ``path``, and return all that it holds.

    Keys must not be null.  Only the key columns of the held rows are read.
    Two runs must not write the same table at once."""
    held = held_rows(rows.sparkSession, path, rows.schema)
    new = rows.join(held.select(*keys), list(keys), "left_anti").select(rows.columns)
    writer = new.write.mode("append").option("maxRecordsPerFile", max_records_per_file)
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return held_rows(rows.sparkSession, path, rows.schema)


def write_apart(rows: DataFrame, root: str, outputs: dict[str, Column], keys: Sequence[str]) -> DataFrame:
    """Add to each table ``<root>/<output>`` the new rows that belong there, and return all ``rows``, computed once."""
    rows = written(rows, "outputs")
    for name, belongs in outputs.items():
        append_new(rows.where(belongs), f"{root}/{name}", keys)
    return rows


def committed_rows(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Rows of all runs that ``commit_run`` finished under ``root``."""
    of_run = StructType().add("run", "string")
    runs = held_rows(spark, f"{root}/commits", of_run)
    return held_rows(spark, f"{root}/rows", StructType(schema.fields + of_run.fields)).join(runs, "run", "left_semi").drop("run")


def commit_run(rows: DataFrame, root: str) -> DataFrame:
    """Add ``rows`` to those under ``root`` all at once, and return all that it holds.

    The rows count from the moment that one small file names their folder, so
    what a stopped run left behind is never read."""
    spark, run = rows.sparkSession, uuid.uuid4().hex
    rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{root}/rows")
    spark.range(1).select(F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return committed_rows(spark, root, rows.schema)
