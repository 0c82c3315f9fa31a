"""From the raw archive tables to the typed bars table.

A price file is accepted when its header, split on commas with each name
trimmed, is a permutation of the seven standard names (case matters). Field k
of a line then means the k-th name of that file's header, so files with
reordered columns are read correctly instead of being appended by position.

Every field is parsed by :mod:`tickwise.functions.fields`. A line with any
unreadable field is quarantined (listed field by field) rather than entering
the bars table with silently missing values. Nothing is deduplicated or
sorted: repeated lines stay, as the source files hold them.

Plan shape: the per-file layout table is small next to the line table and is
joined once (broadcast after a size check); the rest is per-row projection in
one codegen stage, with no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.fields import (
    DATE_PATTERN,
    INFINITY_PATTERN,
    MISSING_TOKENS,
    NUMBER_PATTERN,
    OUTPUT_COLUMN,
    RAW_FIELDS,
    STANDARD_HEADER,
    WHITESPACE,
)
from tickwise.functions.naming import security_name_from_dir, symbol_from_file_name
from tickwise.operators.joins import join_lookup

BAR_COLUMNS = [
    "symbol", "security_name", "source_file", "line_no",
    "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume",
]

BAR_SCHEMA_DDL = (
    "symbol string, security_name string, source_file string, line_no bigint, Date date, "
    "Open double, High double, Low double, Close double, Adj_Close double, Volume double"
)


def _position_column(header: str) -> str:
    return "pos_" + OUTPUT_COLUMN[header]


def header_names(header: Column) -> Column:
    """The header's names, split on commas and trimmed of white space."""
    return F.transform(F.split(header, ",", -1), lambda name: F.btrim(name, F.lit(WHITESPACE)))


def file_layout(price_files: DataFrame) -> DataFrame:
    """One row per listed file: naming, header check and the position of each field.

    Columns: file_path, asset_dir, file_name, symbol, security_name, modified_at,
    header_ok, header_order ('standard', 'permuted' or 'rejected'), reason
    (NULL when accepted) and pos_<column> (1-based field index, NULL when rejected).
    """
    named = price_files.select(
        "file_path", "asset_dir", "file_name", "header", "modified_at", header_names(F.col("header")).alias("_names")
    )
    names = F.col("_names")
    standard = F.array(*[F.lit(h) for h in STANDARD_HEADER])
    is_permutation = (F.size(names) == len(STANDARD_HEADER)) & (
        F.array_sort(names) == F.array_sort(standard)
    )
    checked = named.withColumn("header_ok", F.coalesce(is_permutation, F.lit(False)))
    ok = F.col("header_ok")
    layout = checked.select(
        "file_path",
        "asset_dir",
        "file_name",
        symbol_from_file_name(F.col("file_name")).alias("symbol"),
        security_name_from_dir(F.col("asset_dir")).alias("security_name"),
        "modified_at",
        "header_ok",
        F.when(ok & (names == standard), F.lit("standard"))
        .when(ok, F.lit("permuted"))
        .otherwise(F.lit("rejected"))
        .alias("header_order"),
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("header").isNull(), F.lit("missing header"))
        .when(F.size(names) != len(STANDARD_HEADER), F.lit("header does not have 7 names"))
        .otherwise(F.lit("header names are not Date, Open, High, Low, Close, Adj Close, Volume"))
        .alias("reason"),
        *[
            F.when(ok, F.array_position(names, F.lit(h)).cast("int")).alias(_position_column(h))
            for h in STANDARD_HEADER
        ],
    )
    return layout


def rejected_files(price_files: DataFrame) -> DataFrame:
    """Files whose header fails the rule, with the reason."""
    return (
        file_layout(price_files)
        .filter(~F.col("header_ok"))
        .select("file_path", "asset_dir", "file_name", "reason")
    )


def mapped_lines(price_files: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Lines of accepted files, with each raw field renamed by its file's header.

    Columns: file_path, line_no, symbol, security_name, raw_<column> for the
    seven columns (untrimmed text, as stored).
    """
    layout = file_layout(price_files).filter(F.col("header_ok")).select(
        "file_path", "symbol", "security_name", *[_position_column(h) for h in STANDARD_HEADER]
    )
    lines = join_lookup(price_rows, layout, "file_path").withColumn("_fields", F.array(*RAW_FIELDS))
    return lines.select(
        "file_path",
        "line_no",
        "symbol",
        "security_name",
        *[F.get("_fields", F.col(_position_column(h)) - 1).alias("raw_" + OUTPUT_COLUMN[h]) for h in STANDARD_HEADER],
    )


def _trimmed(pattern: str, tail: str = "") -> str:
    """``pattern`` for a whole field, as it reads without white space at its ends."""
    body = pattern.removeprefix("^").removesuffix("$")
    return rf"\A[{WHITESPACE}]*(?:{body}){tail}[{WHITESPACE}]*\z"


# Line ends that are not trimmed; one after a value doesn't keep it from having the value's shape.
_LINE_END = "[\u0085\u2028\u2029]?"
_NUMBER, _INFINITY, _DATE = (_trimmed(p, _LINE_END) for p in (NUMBER_PATTERN, INFINITY_PATTERN, DATE_PATTERN))
_MISSING = _trimmed("|".join(["", *map(re.escape, MISSING_TOKENS)]))


def classified_fields(lines: DataFrame) -> DataFrame:
    """Adds ``kind_<column>``: 'value', 'missing', 'infinity' or 'bad'.

    Nearly every field is a number or date, which the first pattern tells, so the
    others rarely run. The code Spark generates for a line must stay small: the
    JVM never compiles methods beyond 8,000 bytes, and interprets them instead.
    """
    kinds = {}
    for c in (OUTPUT_COLUMN[h] for h in STANDARD_HEADER):
        raw = F.col("raw_" + c)
        kind = F.when(raw.rlike(_DATE if c == "Date" else _NUMBER), "value").when(raw.isNull() | raw.rlike(_MISSING), "missing")
        if c != "Date":
            kind = kind.when(raw.rlike(_INFINITY), "infinity")
        kinds["kind_" + c] = kind.otherwise("bad")
    return lines.withColumns(kinds)


def _typed_value(c: str) -> Column:
    raw, kind = F.col("raw_" + c), F.col("kind_" + c)
    if c == "Date":
        return F.when(kind == "value", raw.try_cast("date"))
    infinity = F.when(raw.contains("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return F.when(kind == "value", raw.try_cast("double")).when(kind == "infinity", infinity)


def _bad(c: str) -> Column:
    if c == "Date":
        return (F.col("kind_Date") != "missing") & F.col("Date").isNull()
    return F.col("kind_" + c) == "bad"


def checked_lines(price_files: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Every line of an accepted file: raw fields, typed values and a bad flag per field.

    Columns: file_path, line_no, symbol, security_name, raw_<column>,
    <column> (typed), bad_<column>, bad_fields. Bars and quarantined fields
    both derive from this one parse.
    """
    cols = [OUTPUT_COLUMN[h] for h in STANDARD_HEADER]
    fields = classified_fields(mapped_lines(price_files, price_rows))
    typed = fields.select("*", *[_typed_value(c).alias(c) for c in cols])
    flagged = typed.select(
        "file_path",
        "line_no",
        "symbol",
        "security_name",
        *[F.col("raw_" + c) for c in cols],
        *cols,
        *[_bad(c).alias("bad_" + c) for c in cols],
    )
    bad_count = sum((F.col("bad_" + c).cast("int") for c in cols), F.lit(0))
    return flagged.withColumn("bad_fields", bad_count.cast("int"))


def typed_lines(price_files: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Every line of an accepted file, typed, with a count of unreadable fields.

    Columns: file_path, line_no, symbol, security_name, Date, Open, High, Low,
    Close, Adj_Close, Volume, bad_fields (int).
    """
    cols = [OUTPUT_COLUMN[h] for h in STANDARD_HEADER]
    return checked_lines(price_files, price_rows).select(
        "file_path", "line_no", "symbol", "security_name", *cols, "bad_fields"
    )


def clean_bars(checked: DataFrame) -> DataFrame:
    """Bars from checked lines: the lines with no bad field.

    Clean lines are kept by a generator over an array of at most one element
    rather than by a ``Filter``: a filter on the parse result would be pushed
    below the parsing projections (and into the join condition), parsing every
    line twice; the generator keeps one parse per line. The array is built by
    a condition, which Spark compiles; it interprets functions of arrays that
    take a lambda. file_path passes through the generator untouched, so a
    partitioning of the lines on it stays visible to later operators.
    """
    row = F.struct(*[F.col(c) for c in BAR_COLUMNS if c != "source_file"])
    return (
        checked.select("file_path", F.inline(F.when(F.col("bad_fields") == 0, F.array(row))))
        .withColumnRenamed("file_path", "source_file")
        .select(*BAR_COLUMNS)
    )


def bars(price_files: DataFrame, price_rows: DataFrame) -> DataFrame:
    """The bars table: one row per clean line of an accepted file."""
    return clean_bars(checked_lines(price_files, price_rows))


def bad_fields(checked: DataFrame) -> DataFrame:
    """Quarantined fields from checked lines: one row per (line, bad field).

    Lines are first narrowed to those with a bad field (few, in practice);
    only they are expanded field by field.
    """
    checks = F.array(
        *[
            F.struct(
                F.lit(h).alias("column_name"),
                F.col("raw_" + OUTPUT_COLUMN[h]).alias("raw_value"),
                F.col("bad_" + OUTPUT_COLUMN[h]).alias("bad"),
            )
            for h in STANDARD_HEADER
        ]
    )
    return (
        checked.filter(F.col("bad_fields") > 0)
        .select("file_path", "line_no", F.explode(F.filter(checks, lambda c: c["bad"])).alias("b"))
        .select("file_path", "line_no", "b.column_name", "b.raw_value")
    )


def quarantined_fields(price_files: DataFrame, price_rows: DataFrame) -> DataFrame:
    """One row per (line, field) whose text stops the line from entering the bars table.

    Columns: file_path, line_no, column_name (the header name), raw_value (as stored).
    """
    return bad_fields(checked_lines(price_files, price_rows))


def measures_with_flags(price_files: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Typed fields of every line of accepted files, none dropped, with bad_fields."""
    return typed_lines(price_files, price_rows).select(
        "file_path", "line_no", "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume",
        "bad_fields",
    )


def line_counts(price_rows: DataFrame) -> DataFrame:
    """Raw lines per file (``series``, ``rows``): an upper bound of each series' bars, without parsing any."""
    return price_rows.groupBy(F.col("file_path").alias("series")).agg(F.count(F.lit(1)).alias("rows"))


def file_symbols(price_files: DataFrame) -> DataFrame:
    """Ticker symbol and asset class of every listed file."""
    return price_files.select(
        "file_path",
        symbol_from_file_name(F.col("file_name")).alias("symbol"),
        security_name_from_dir(F.col("asset_dir")).alias("security_name"),
    )


def file_inventory(price_files: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Every listed file with its header check, line counts and ingest outcome."""
    layout = file_layout(price_files)
    line_counts = price_rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("line_count"))
    outcome = (
        typed_lines(price_files, price_rows)
        .groupBy("file_path")
        .agg(
            F.count(F.when(F.col("bad_fields") > 0, 1)).alias("quarantined_lines"),
            F.count(F.when(F.col("bad_fields") == 0, 1)).alias("bar_rows"),
        )
    )
    return (
        layout.join(line_counts, "file_path", "left")
        .join(outcome, "file_path", "left")
        .select(
            "file_path",
            "asset_dir",
            "file_name",
            "header_ok",
            "header_order",
            F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
            F.coalesce("quarantined_lines", F.lit(0)).cast("bigint").alias("quarantined_lines"),
            F.coalesce("bar_rows", F.lit(0)).cast("bigint").alias("bar_rows"),
        )
    )
