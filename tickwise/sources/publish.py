"""Publishing tables so that readers only ever see whole, matching versions.

A publication is a folder. A run writes each of its tables below ``data``, in
folders of its own, and then adds one small file to ``releases`` that names the
folders each table now consists of. That file appears by a single rename, so
all tables of a run change together, and readers follow the newest file. A run
stopped before that leaves folders no release names; the release before it
stays as it was. Published files are never moved or deleted: what old releases
name is for the owner's retention policy to remove. One run at a time may
publish to a folder.

Tables that are refreshed in part are kept in buckets by series: a refresh
writes the buckets it touches and names the others' folders again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "series_bucket"


def located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in a folder; none if there is no such folder."""
    fs, place = located(spark, folder)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(place)) if fs.exists(place) else []


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, place = located(spark, path)
    return bool(fs.exists(place))


def bucket_of(series: str | Column, buckets: int) -> Column:
    """Bucket of a series: the task that a shuffle on the series into ``buckets`` partitions sends it to."""
    return F.pmod(F.hash(series), F.lit(buckets))


class Publication:
    """The tables below ``root`` as last released, and those this run adds.

    ``write`` and ``write_buckets`` take effect for readers with ``commit``;
    tables not written by this run stay as released.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.run = spark, root.rstrip("/"), uuid.uuid4().hex[:12]
        releases = [name for name in entry_names(spark, f"{self.root}/releases") if name.endswith(".json")]
        self.number = int(releases[-1].removesuffix(".json")) if releases else 0
        self.tables: dict[str, dict] = {}
        if releases:
            fs, place = located(spark, f"{self.root}/releases/{releases[-1]}")
            stream = fs.open(place)
            try:
                self.tables = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()

    def read(self, table: str, buckets: Iterable[int | str] | None = None) -> DataFrame:
        """A table of this publication, or only some of its buckets or parts."""
        if table not in self.tables:
            raise FileNotFoundError(f"no table {table} is published in {self.root}")
        entry = self.tables[table]
        schema = StructType.fromJson(entry["schema"])
        wanted = None if buckets is None else {str(b) for b in buckets}
        folders = [f"{self.root}/data/{path}" for b, path in entry["folders"].items() if wanted is None or b in wanted]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders).select(*schema.names)

    def write(self, table: str, df: DataFrame, partition_by: Iterable[str] = ()) -> DataFrame:
        """Write a whole table and return it as written."""
        folder = f"{table}-{self.run}"
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/data/{folder}")
        self.tables[table] = {"schema": df.schema.jsonValue(), "folders": {"all": folder}}
        return self.read(table)

    def write_buckets(
        self, table: str, df: DataFrame, buckets: int, series: str = "source_file", only: Iterable[int] | None = None
    ) -> DataFrame:
        """Write a table in buckets by series and return it as written.

        With ``only``, ``df`` holds all rows of those buckets and the others
        keep their files.
        """
        bucketed = df.withColumn(BUCKET, bucket_of(series, buckets))
        written = self.write_parts(table, bucketed, BUCKET, None if only is None else map(str, only))
        self.tables[table]["buckets"] = buckets
        return written

    def write_parts(self, table: str, df: DataFrame, column: str, replaced: Iterable[str] | None = None) -> DataFrame:
        """Write a table with one folder per value of ``column``, which readers don't see, and return it.

        With ``replaced``, those folders' rows go and all others stay.
        """
        folder = f"{table}-{self.run}"
        df.write.partitionBy(column).parquet(f"{self.root}/data/{folder}")
        gone = None if replaced is None else set(replaced)
        old = {} if gone is None else self.tables[table]["folders"]
        folders = {part: path for part, path in old.items() if part not in gone}
        for name in entry_names(self.spark, f"{self.root}/data/{folder}"):
            if name.startswith(f"{column}="):
                folders[name.partition("=")[2]] = f"{folder}/{name}"
        self.tables[table] = {"schema": df.drop(column).schema.jsonValue(), "folders": folders}
        return self.read(table)

    def commit(self) -> None:
        """Release everything written so far, in one step."""
        fs, draft = located(self.spark, f"{self.root}/releases/.{self.run}.draft")
        stream = fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(self.tables).encode()))
        finally:
            stream.close()
        _, final = located(self.spark, f"{self.root}/releases/{self.number + 1:012d}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise OSError(f"another run has published to {self.root}; start this one again")
        self.number += 1


def published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The newest released version of a table."""
    return Publication(spark, root).read(table)


def publish_table(spark: SparkSession, df: DataFrame, root: str, table: str) -> DataFrame:
    """Release ``df`` as the new version of one table and return it as written."""
    publication = Publication(spark, root)
    written = publication.write(table, df)
    publication.commit()
    return written
