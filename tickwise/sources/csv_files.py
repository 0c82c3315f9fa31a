"""CSV files of the archive's downstream tools: one file per series, merged files, conversion.

Typed columns round-trip through CSV: NULL is an empty field, doubles are
written in their shortest exact decimal form (infinities as ``Infinity``),
dates as ``yyyy-MM-dd``. Reading always uses an explicit schema checked
against every file's header (``enforceSchema=false``), so a file whose
columns differ fails the read, naming the file, instead of being appended
by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField, StructType

from tickwise.operators.ingest import BAR_COLUMNS, BAR_SCHEMA_DDL
from tickwise.operators.joins import join_lookup
from tickwise.operators.rolling import date_order
from tickwise.sources.publish import located, path_exists

# Types of the columns of bars and stats tables.
COLUMN_TYPES = {
    "symbol": "string",
    "security_name": "string",
    "source_file": "string",
    "line_no": "bigint",
    "Date": "date",
    "Open": "double",
    "High": "double",
    "Low": "double",
    "Close": "double",
    "Adj_Close": "double",
    "Volume": "double",
    "vol_moving_avg": "double",
    "adj_close_rolling_med": "double",
}

SERIES_DIR_COLUMN = "series"
# Sorts before Spark's part files.
HEADER_FILE = "header.csv"


# Text is written as it is, outer blanks included.
WRITE_OPTIONS = {
    "header": True,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _reader(spark: SparkSession, schema: StructType | str):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
    )


def schema_for(columns: list[str]) -> str:
    """Schema (DDL) of a bars or stats CSV from its header names."""
    return ", ".join(f"`{c}` {COLUMN_TYPES.get(c, 'string')}" for c in columns)


def write_series_files(df: DataFrame, output_root: str) -> None:
    """Write one headered CSV file per source_file, rows in series order.

    Rows are hash-partitioned on the series, so each series is written by a
    single task into its own folder ``series=<source_file>`` (the value is
    escaped, so equal file names in different folders stay distinct), and
    sorted within the partition so the file holds the series in order. The
    one-file-per-series layout is what downstream tools read; it means a
    single task writes each series.
    """
    keyed = df.withColumn(SERIES_DIR_COLUMN, F.col("source_file"))
    (
        keyed.repartition(SERIES_DIR_COLUMN)
        .sortWithinPartitions(F.col(SERIES_DIR_COLUMN), *date_order())
        .write.mode("overwrite")
        .partitionBy(SERIES_DIR_COLUMN)
        .options(**WRITE_OPTIONS)
        .csv(output_root)
    )


def read_series_files(spark: SparkSession, root: str, schema: StructType | str = BAR_SCHEMA_DDL) -> DataFrame:
    """All CSV files under ``root``, each checked against the schema by its header."""
    return _reader(spark, schema).option("recursiveFileLookup", True).csv(root)


def written_series(spark: SparkSession, root: str, schema: StructType | str = BAR_SCHEMA_DDL) -> DataFrame:
    """Per series: the file it was written to and the number of data lines read back."""
    rows = read_series_files(spark, root, schema).select("source_file", F.col("_metadata.file_path").alias("path"))
    return rows.groupBy("source_file").agg(
        F.url_decode(F.replace(F.max("path"), F.lit("+"), F.lit("%2B"))).alias("output_path"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("path").alias("files"),
    )


def file_headers(spark: SparkSession, root: str) -> DataFrame:
    """``path`` and ``names``, the column names in the order of its header, of every CSV file under ``root``."""
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(root)
    first = lines.filter(F.col("_metadata.file_block_start") == 0).select(
        F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("id"), "value"
    )
    header = F.regexp_replace(F.min_by("value", "id"), "^\ufeff", "")
    return first.groupBy("path").agg(header.alias("header")).select(
        "path", F.transform(F.split("header", ","), lambda name: F.btrim(name, F.lit('" '))).alias("names")
    )


def read_by_own_header(spark: SparkSession, root: str, columns: dict[str, str]) -> DataFrame:
    """All CSV files under ``root``, the fields of each mapped to ``columns`` (name: type) by its own header.

    A file whose names are not exactly those of ``columns``, in any order and
    with equal case, fails the job with an error that names the file.
    """
    names = F.array(*map(F.lit, columns))
    headers = file_headers(spark, root)
    message = F.concat(F.lit("the columns of "), "path", F.lit(" are not those of the other files: "), F.array_join("names", ","))
    same = F.array_sort("names") == F.array_sort(names)
    headers = headers.select("path", F.when(same, F.col("names")).otherwise(F.raise_error(message)).alias("names"))
    fields = [f"field_{i}" for i in range(len(columns))]
    options = {"header": True, "enforceSchema": True, "mode": "FAILFAST", "recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
    text = spark.read.schema(", ".join(f"{field} string" for field in fields)).options(**options).csv(root)
    rows = join_lookup(text.select("*", F.col("_metadata.file_path").alias("path")), headers, "path")
    values = F.array(*fields)
    return rows.select(
        *[F.get(values, (F.array_position("names", name) - 1).cast("int")).cast(type_).alias(name) for name, type_ in columns.items()]
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file in whatever store ``path`` names."""
    fs, place = located(spark, path)
    stream = fs.create(place, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def merge_files(
    spark: SparkSession, root: str, output_path: str, columns: Sequence[str] = tuple(BAR_COLUMNS), single_file: bool = False
) -> DataFrame:
    """Concatenate the CSV files under ``root`` (UNION ALL) and write them under one header.

    By default the merged table is a folder whose files, joined in the order of
    their names, are one CSV: the first holds the header, the others only lines.
    ``single_file`` writes one file through one task, for tools that need
    exactly one (it does not scale past one writer).
    """
    types = {name: COLUMN_TYPES.get(name, "string") for name in columns}
    merged = read_by_own_header(spark, root, types)
    if single_file:
        merged.coalesce(1).write.mode("overwrite").options(**WRITE_OPTIONS).csv(output_path)
    else:
        merged.write.mode("overwrite").options(**WRITE_OPTIONS | {"header": False}).csv(output_path)
        write_text_file(spark, f"{output_path.rstrip('/')}/{HEADER_FILE}", ",".join(columns) + "\n")
    return read_merged(spark, output_path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """A merged CSV: one file with a header, or a folder whose first file holds it."""
    header = f"{path.rstrip('/')}/{HEADER_FILE}"
    apart = path_exists(spark, header)
    columns = spark.read.option("header", True).csv(header if apart else path).columns
    lines = _reader(spark, schema_for(columns))
    return (lines.option("header", False).option("pathGlobFilter", "part-*") if apart else lines).csv(path)


def inferred_schema(spark: SparkSession, csv_path: str) -> StructType:
    """Schema of any headered CSV: ``COLUMN_TYPES``, and types found from all values of other columns.

    Numbers written with leading zeros are codes and stay text.
    """
    text = spark.read.option("header", True).csv(csv_path)
    others = [c for c in text.columns if c not in COLUMN_TYPES]
    known = StructType([StructField(c, DataType.fromDDL(COLUMN_TYPES.get(c, "string"))) for c in text.columns])
    if not others:
        return known
    found = spark.read.options(header=True, inferSchema=True, dateFormat="yyyy-MM-dd").csv(csv_path).schema
    numbers = [i for i, c in enumerate(text.columns) if c in others and isinstance(found[i].dataType, NumericType)]
    padded = text.toDF(*map(str, range(len(text.columns)))).agg(
        F.count(F.lit(1)), *[F.coalesce(F.bool_or(F.col(str(i)).rlike("^\\s*[+-]?0[0-9]")), F.lit(False)).alias(str(i)) for i in numbers]
    ).first()
    codes = {i for i in numbers if padded[str(i)]}
    return StructType([found[i] if c in others and i not in codes else known[i] for i, c in enumerate(text.columns)])


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Convert any headered CSV to typed Parquet, replacing earlier output.

    Types of bars and stats columns come from the header names: identifiers
    stay text even when a value looks like a number or a missing-value token
    (the ticker ``NA``). Types of other columns are found from all their values.
    """
    if path_exists(spark, f"{csv_path.rstrip('/')}/{HEADER_FILE}"):
        typed = read_merged(spark, csv_path)
    else:
        typed = _reader(spark, inferred_schema(spark, csv_path)).csv(csv_path)
    typed.write.mode("overwrite").parquet(parquet_path)
    return spark.read.parquet(parquet_path)
