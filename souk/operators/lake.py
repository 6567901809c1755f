"""The lake: log records by topic and day, added in small files and merged into large ones.

Both steps commit whole days at once, so a reader sees a record exactly once at
any time, and a job that was stopped is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.operators.logs import RECORD
from souk.operators.ordered import row_number_within
from souk.sources.versions import VersionedTable

DAY = ["topic", "year", "month", "day"]


def lake_table(spark: SparkSession, root: str, schema: StructType) -> VersionedTable:
    return VersionedTable(spark, root, schema, DAY)


def write_lake(rows: DataFrame, root: str, max_records_per_file: int = 1000) -> DataFrame:
    """Add the records that the lake lacks, and return all that it holds."""
    lake = lake_table(rows.sparkSession, root, rows.schema)
    new = rows.join(lake.read().select(RECORD), RECORD, "left_anti")
    lake.commit(new, max_records_per_file=max_records_per_file)
    return lake.read()


def compact_lake(lake: VersionedTable, max_records_per_file: int = 100_000) -> DataFrame:
    """Rewrite every day that lies in more files than it needs; the records and files of all days, before and after.

    Records are numbered within their day and dealt to its files by number, so a
    large day is written by many tasks."""
    def days(name: str) -> DataFrame:
        return lake.files().groupBy("part", *DAY).agg(F.sum("records").alias("records"), F.count("*").alias(name))

    needed = F.ceil(F.col("records") / max_records_per_file)
    before = lake.spark.createDataFrame(days("files_before").collect(), days("files_before").schema)  # a row for each day
    many = [row["part"] for row in before.where(F.col("files_before") > needed).collect()]
    if many:
        numbered = row_number_within(lake.read(many), ["partition", "offset"], "number", group=DAY)
        files = before.where(F.col("part").isin(many)).agg(F.sum(needed)).first()[0]
        dealt = numbered.repartition(int(files), *DAY, F.floor((F.col("number") - 1) / max_records_per_file))
        lake.commit(dealt, many, max_records_per_file=max_records_per_file)
    return before.join(days("files_after").select("part", "files_after"), "part").select(*DAY, "records", "files_before", "files_after")
