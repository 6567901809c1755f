"""Tables whose parts are replaced all at once.

The rows lie in folders by part: a day, or a hash bucket of a key.  A commit
writes new folders beside the old ones, and then one small file that names, for
every part, the folders that hold it.  From that moment the commit counts as a
whole; what a stopped one left behind is never read.  Only the parts that a
commit touches are written.  Old folders stay, so a query that still reads them
is not disturbed; remove them by their age if space matters.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructField, StructType

from souk.sources.appends import held_rows

VERSION = StructType().add("version", "long").add("folders", MapType(StringType(), ArrayType(StringType())))


def _part_of_file() -> Column:
    """The folders between a run's and the file, such as ``topic=a/day=3``."""
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(file, "/rows/run=[0-9a-f]+/(.*)/[^/]*$", 1)


class VersionedTable:
    """The table under ``root``, with a folder level for each of the columns ``parts``.

    One job at a time may write it."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, parts: Sequence[str]):
        self.spark, self.root, self.schema, self.parts = spark, root, schema, list(parts)

    def current(self) -> tuple[int, dict[str, list[str]]]:
        """The latest version, -1 if there is none, and the folders of every part."""
        row = held_rows(self.spark, f"{self.root}/versions", VERSION).orderBy(F.desc("version")).first()
        return (row["version"], row["folders"]) if row else (-1, {})

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """The rows of all parts, or ``only`` of these, such as ``bucket=3``."""
        folders = self.current()[1]
        paths = [f"{self.root}/rows/run={run}/{part}" for part in folders if only is None or part in only for run in folders[part]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self._reader().parquet(*paths).select(self.schema.names)

    def files(self) -> DataFrame:
        """Every data file that counts: its ``part`` as a path and by column, and its ``records``."""
        folders = self.current()[1]
        paths = [f"{self.root}/rows/run={run}/{part}" for part, runs in folders.items() for run in runs]
        if not paths:
            return self.spark.createDataFrame([], self.schema).select(
                F.lit("").alias("part"), *self.parts, F.lit(0).cast("long").alias("records"))
        return self._reader().parquet(*paths).groupBy(_part_of_file().alias("part"), *self.parts, F.col("_metadata.file_path").alias("file")) \
            .agg(F.count("*").alias("records")).drop("file")

    def _reader(self):
        schema = StructType([*self.schema.fields, *StructType().add("run", "string").fields])
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/rows")

    def commit(self, rows: DataFrame, replaced: Collection[str] = (), version: int | None = None, max_records_per_file: int = 0) -> None:
        """Add ``rows``, in place of all that the parts ``replaced`` hold.

        A ``version`` that the table has reached is not written again, so a repeated batch changes nothing."""
        last, folders = self.current()
        if version is not None and version <= last:
            return
        run = uuid.uuid4().hex
        path = f"{self.root}/rows/run={run}"
        rows.select(self.schema.names).write.partitionBy(*self.parts).option("maxRecordsPerFile", max_records_per_file).parquet(path)
        written = self._reader().parquet(path).select(_part_of_file().alias("part")).distinct().collect()
        now = {part: runs for part, runs in folders.items() if part not in replaced}
        for row in written:
            now[row["part"]] = [*now.get(row["part"], []), run]
        self._publish(last + 1 if version is None else version, now)

    def _publish(self, version: int, folders: dict[str, list[str]]) -> None:
        self.spark.createDataFrame([(version, folders)], VERSION).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")


class KeyedTable:
    """A table by hash buckets of ``key``, into which new rows are merged."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, buckets: int = 64):
        """``buckets`` must stay the same for the life of a table; take one for each gigabyte or so that it may hold."""
        self.key, self.buckets = key, buckets
        self.table = VersionedTable(spark, root, StructType([*schema.fields, StructField("bucket", IntegerType())]), ["bucket"])

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")

    def version(self) -> int:
        return self.table.current()[0]

    def merge(self, rows: DataFrame, fold: Callable[[DataFrame], DataFrame], version: int | None = None,
              without: DataFrame | None = None) -> None:
        """Put ``fold`` of the held and the new rows in place of the held ones, in the buckets of the new rows.

        ``fold`` must give the same whatever was folded before.  ``rows`` is read
        twice.  Held rows whose key is in ``without`` are forgotten; all these keys
        must be among those of ``rows``."""
        bucket = F.pmod(F.hash(self.key), F.lit(self.buckets)).cast("int")
        touched = [f"bucket={row[0]}" for row in rows.select(bucket).distinct().collect()]
        held = self.table.read(touched).drop("bucket")
        if without is not None:
            held = held.join(without, self.key, "left_anti").select(held.columns)
        merged = fold(held.unionByName(rows.select(held.columns))).withColumn("bucket", bucket)
        self.table.commit(merged.repartition(max(1, len(touched)), "bucket"), touched, version)
