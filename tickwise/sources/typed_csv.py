"""Converting a headered CSV of any schema to Parquet, with types found from its values.

One aggregate over the text finds, for every column at once, which types all
its values fit. Blanks around a value and missing-value tokens fit every type;
in the typed column such a token is NULL. Text columns keep their values exactly
as written, and only an unquoted empty field is NULL there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.fields import DATE_PATTERN, INFINITY_PATTERN, MISSING_TOKENS, NUMBER_PATTERN, WHITESPACE

TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# Stands for an unquoted empty field while a file is read; no text file holds this character.
EMPTY_FIELD = "\0"
# Quotes inside a field are doubled, and a field may hold line breaks.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_text_columns(spark: SparkSession, csv_path: str) -> DataFrame:
    """All columns as text: an unquoted empty field is NULL, a quoted one an empty text."""
    options = {**CSV_OPTIONS, "nullValue": EMPTY_FIELD, "emptyValue": "", "multiLine": True, "mode": "FAILFAST"}
    return spark.read.options(**options).csv(csv_path)


def typed_values(text: Column) -> dict[str, Column]:
    """The value as each type, in the order they are tried; NULL where it does not fit."""
    value = F.btrim(text, F.lit(WHITESPACE))
    number = F.when(value.rlike(NUMBER_PATTERN), value.try_cast("double"))
    infinite = F.when(value.startswith("-"), float("-inf")).otherwise(float("inf"))
    return {
        "bigint": F.when(value.rlike("^-?[0-9]+$"), value.try_cast("bigint")),
        "boolean": F.when(F.lower(value).isin("true", "false"), value.try_cast("boolean")),
        "date": F.when(value.rlike(DATE_PATTERN), value.try_cast("date")),
        "timestamp": F.when(value.rlike(TIMESTAMP_PATTERN), value.try_cast("timestamp_ntz")),
        "double": F.when(value.rlike(INFINITY_PATTERN), infinite).otherwise(number),
    }


def is_missing(text: Column) -> Column:
    value = F.btrim(text, F.lit(WHITESPACE))
    return text.isNull() | value.isin("", *MISSING_TOKENS)


def column_types(table: DataFrame) -> list[str]:
    """Type of each text column of ``table``: the first that all its values fit, else string."""
    numbered = table.toDF(*[f"c{i}" for i in range(len(table.columns))])
    checks = []
    for name in numbered.columns:
        text = F.col(name)
        checks += [
            F.every(is_missing(text) | typed.isNotNull()).alias(f"{name}_{type_}") for type_, typed in typed_values(text).items()
        ]
        checks.append(F.every(is_missing(text)).alias(f"{name}_missing"))
    if not checks:
        return []
    fits = numbered.agg(*checks).first()
    found = []
    for name in numbered.columns:
        types = [type_ for type_ in typed_values(F.col(name)) if fits[f"{name}_{type_}"]]
        # An empty table gives NULL, a column of tokens alone fits everything: both stay text.
        found.append(types[0] if types and fits[f"{name}_missing"] is False else "string")
    return found


def convert_csv(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Write the CSV at ``csv_path`` as typed Parquet, replacing earlier output, and describe its columns.

    Timestamps have no time zone. One row per column: column_name, position from
    1, type, row_count and null_count of the Parquet table.
    """
    text = read_text_columns(spark, csv_path)
    types = column_types(text)
    numbered = text.toDF(*[f"c{i}" for i in range(len(types))])
    typed = [
        F.when(~is_missing(F.col(name)), typed_values(F.col(name))[type_]) if type_ != "string" else F.col(name)
        for name, type_ in zip(numbered.columns, types, strict=True)
    ]
    named = [value.alias(name) for value, name in zip(typed, text.columns, strict=True)]
    numbered.select(*named).write.mode("overwrite").parquet(parquet_path)
    written = spark.read.parquet(parquet_path)
    written = written.toDF(*numbered.columns)
    described = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(types[i]).alias("type"),
                F.count(F.lit(1)).alias("row_count"),
                (F.count(F.lit(1)) - F.count(f"c{i}")).alias("null_count"),
            )
            for i, name in enumerate(text.columns)
        ]
    )
    return written.agg(described.alias("columns")).select(F.inline("columns"))
