"""The archive's lines kept together by ticker file, in data files of limited size.

A ticker file with up to ``part_rows`` lines lies in one data file. A longer one
fills data files of its own, and what is left over lies in one more. So reading
or refreshing a few ticker files touches only the data files that hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.joins import join_lookup
from tickwise.sources.publish import Publication, bucket_of

PART_ROWS = 100_000
TABLE, INDEX, PART = "price_lines", "line_parts", "part"


def _offsets(counts: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """``counts`` with the running sum of ``rows`` before each row in its group."""
    before = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(name, F.coalesce(F.sum("rows").over(before), F.lit(0)))


def _parted(rows: DataFrame, part_rows: int, run: str) -> DataFrame:
    """Adds to each line the ``part`` it is written to.

    Every full set of ``part_rows`` lines of a ticker file is a part, and so is
    a rest of more than half of that. Smaller rests share parts: those that
    start within the same half of ``part_rows`` in one long row of rests.
    """
    spark = rows.sparkSession
    # Line numbers are unique in a file, so no block has more than part_rows lines.
    blocks = rows.withColumn("block", F.floor(F.col("line_no") / part_rows))
    counts = blocks.groupBy("file_path", "block").agg(F.count("*").alias("rows"))
    starts = _offsets(counts, ["file_path"], ["block"], "start").drop("rows")
    in_block = Window.partitionBy("file_path", "block").orderBy("line_no")
    numbered = join_lookup(blocks.withColumn("nth", F.row_number().over(in_block) - 1), starts, ["file_path", "block"])

    rests = counts.groupBy("file_path").agg(F.sum("rows").alias("lines")).withColumn("rows", F.col("lines") % part_rows)
    rests = rests.withColumn("bucket", bucket_of("file_path", int(spark.conf.get("spark.sql.shuffle.partitions"))))
    small = rests.filter(F.col("rows") <= part_rows / 2)
    # Two steps, so that no task sees all ticker files: within a bucket, then over the buckets.
    buckets = _offsets(small.groupBy("bucket").agg(F.sum("rows").alias("rows")), [], ["bucket"], "before").drop("rows")
    shared = F.floor((F.col("before") + F.col("within")) / (part_rows / 2))
    small = join_lookup(_offsets(small, ["bucket"], ["file_path"], "within"), buckets, "bucket").select("file_path", shared.alias("shared"))
    whole = rests.select("file_path", (F.col("lines") - F.col("rows")).alias("full_rows"))
    placed = join_lookup(join_lookup(numbered, whole, "file_path"), small, "file_path", "left")
    at = F.col("start") + F.col("nth")
    own = F.sha2(F.concat_ws("|", F.floor(at / part_rows), "file_path"), 256)
    key = F.when((at >= F.col("full_rows")) & F.col("shared").isNotNull(), F.col("shared").cast("string")).otherwise(own)
    return placed.select(*rows.columns, F.concat(F.lit(f"{run}-"), key).alias(PART))


def _write(publication: Publication, rows: DataFrame, part_rows: int, replaced: list[str] | None) -> None:
    parted = _parted(rows, part_rows, publication.run).repartition(PART).sortWithinPartitions(PART, "file_path", "line_no")
    kept = None if replaced is None else publication.read(INDEX).filter(~F.col(PART).isin(replaced))
    publication.write_parts(TABLE, parted, PART, replaced)
    folder = publication.spark.read.schema(parted.schema).parquet(f"{publication.root}/data/{TABLE}-{publication.run}")
    index = folder.groupBy("file_path", PART).agg(F.count("*").alias("lines"))
    publication.write(INDEX, index if kept is None else kept.unionByName(index))
    publication.commit()


def write_clustered(rows: DataFrame, root: str, part_rows: int = PART_ROWS) -> None:
    """Release ``rows`` (file_path, line_no and fields) as a clustered table, in place of an earlier one."""
    _write(Publication(rows.sparkSession, root), rows, part_rows, None)


def parts_of(spark: SparkSession, root: str, files: DataFrame) -> list[str]:
    """The parts that hold lines of ``files`` (file_path)."""
    index = Publication(spark, root).read(INDEX)
    return [row[0] for row in join_lookup(index, files, "file_path", "left_semi").select(PART).distinct().collect()]


def read_clustered(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """The whole table, or the lines of ``files`` (file_path) from only the data files that hold them."""
    publication = Publication(spark, root)
    if files is None:
        return publication.read(TABLE)
    return join_lookup(publication.read(TABLE, parts_of(spark, root, files)), files, "file_path", "left_semi")


def refresh_clustered(files: DataFrame, rows: DataFrame, root: str, part_rows: int = PART_ROWS) -> None:
    """Replace all lines of ``files`` (file_path) by those in ``rows``, which may have none.

    Only the parts that hold lines of these files are written anew, with their
    other lines. Repeating a refresh leaves the rows as they are.
    """
    spark = rows.sparkSession
    publication = Publication(spark, root)
    touched = parts_of(spark, root, files)
    kept = join_lookup(publication.read(TABLE, touched), files, "file_path", "left_anti")
    fresh = join_lookup(rows, files, "file_path", "left_semi")
    _write(publication, kept.unionByName(fresh.select(kept.columns)), part_rows, touched)


def data_files(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker file: line_count, and data_files, the number of data files that hold any of its lines."""
    held = read_clustered(spark, root).groupBy("file_path", F.col("_metadata.file_path").alias("data_file"))
    counted = held.agg(F.count("*").alias("lines")).groupBy("file_path")
    return counted.agg(F.sum("lines").alias("line_count"), F.count("*").alias("data_files"))
