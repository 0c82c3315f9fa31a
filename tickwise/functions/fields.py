"""Rules for the text fields of a price line, and finiteness tests.

A field is trimmed of white space and then read as one of:

* missing: NULL, empty, or one of ``MISSING_TOKENS`` -> NULL, not an error;
* a number in decimal or exponent form (``NUMBER_PATTERN``) -> that double;
* an infinity token (``INFINITY_PATTERN``) -> +/- infinity;
* for the date field, a ``yyyy-MM-dd`` calendar date (``DATE_PATTERN``).

Anything else is a bad field: the line is quarantined instead of silently
getting a missing value. :mod:`tickwise.operators.ingest` applies the rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header names of a price file, in the standard column order.
STANDARD_HEADER = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]

# Field columns of the raw line table; field k holds the k-th value of a line.
RAW_FIELDS = ["date", "open", "high", "low", "close", "adj_close", "volume"]

# Output column for each header name (Parquet-friendly, no space).
OUTPUT_COLUMN = {
    "Date": "Date",
    "Open": "Open",
    "High": "High",
    "Low": "Low",
    "Close": "Close",
    "Adj Close": "Adj_Close",
    "Volume": "Volume",
}

MEASURE_HEADERS = STANDARD_HEADER[1:]
MEASURE_COLUMNS = [OUTPUT_COLUMN[h] for h in MEASURE_HEADERS]

# Tokens that spreadsheet and dataframe tools write for a missing value.
MISSING_TOKENS = [
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#NA", "None", "<NA>",
]

# Characters stripped from both ends of a field.
WHITESPACE = " \t\r\n\f\u000b"

# A decimal or exponent-form number, with an optional sign.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The infinity tokens that archive files use.
INFINITY_PATTERN = r"^(-?inf|Infinity)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def finite_or_null(value: Column) -> Column:
    """NULL for NaN and infinities, so counting non-NULLs counts finite values."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def is_finite(value: Column) -> Column:
    """True when a double is neither NULL, NaN nor infinite."""
    return F.coalesce(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), F.lit(False))
