"""Read the raw tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from souk.schemas import RAW_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` under ``tables_dir``; declared schema when known."""
    reader = spark.read
    schema = RAW_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, most_batches: int = 8) -> DataFrame:
    """The same table read as a file stream (new files become micro-batches).

    The stream watches all that is named like the table, ``<name>.parquet`` and, as
    data arrives, ``<name>*.parquet``: single files, and folders of files as Spark
    writes them.  The files that wait now are taken in at most ``most_batches``
    batches, so a table of many small files does not cost a batch for each."""
    path = table_path(tables_dir, f"{name}*")
    try:
        waiting = len(spark.read.schema(RAW_TABLES[name]).parquet(path).inputFiles())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        waiting = 0
    files = max(1, -(-waiting // most_batches))
    return spark.readStream.schema(RAW_TABLES[name]).option("maxFilesPerTrigger", files).parquet(path)
