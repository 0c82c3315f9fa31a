"""Reading the prediction service's request URLs.

The service takes its two features from the query string. Pairs are split
on '&', each into a name and a value at the first '='; both are URL-decoded
('+' is a space, %XX a UTF-8 byte). Names match exactly; for a repeated name
the first pair counts. A value must read, once trimmed, as a finite decimal
or exponent number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.fields import NUMBER_PATTERN

# The route that serves predictions, and its method.
PREDICT_PATH = "/predict"
PREDICT_METHOD = "GET"
# Query parameters the service reads, in feature-vector order.
FEATURE_PARAMS = ["vol_moving_avg", "adj_close_rolling_med"]


def url_path(url: Column) -> Column:
    """The url up to, not including, the first '?', exactly as logged."""
    return F.substring_index(url, "?", 1)


def url_query(url: Column) -> Column:
    """The text after the first '?', empty when there is none."""
    at = F.instr(url, "?")
    return F.when(at > 0, F.substr(url, at + 1)).otherwise(F.lit(""))


def is_prediction(method: Column, url: Column) -> Column:
    return (method == PREDICT_METHOD) & (url_path(url) == PREDICT_PATH)


def _decoded(text: Column) -> Column:
    return F.try_url_decode(text)


def query_pairs(url: Column) -> Column:
    """The pairs of the query string, still encoded."""
    return F.split(url_query(url), "&", -1)


def named_pair(pairs: Column, name: str) -> Column:
    """The first of ``pairs`` that is named ``name``; NULL when absent."""
    return F.get(F.filter(pairs, lambda p: _decoded(F.substring_index(p, "=", 1)) == F.lit(name)), 0)


def pair_value(pair: Column) -> Column:
    """The decoded value of a pair.

    A pair without '=' has the empty value. A value whose percent-escapes
    cannot be decoded comes back as the empty text, so it reads as invalid
    rather than as missing.
    """
    eq = F.instr(pair, "=")
    raw = F.when(eq > 0, F.substr(pair, eq + 1)).otherwise(F.lit(""))
    return F.when(pair.isNotNull(), F.coalesce(_decoded(raw), F.lit("")))


def number(trimmed: Column) -> Column:
    """The double that a trimmed value holds, infinite if it is too large, else NULL."""
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))
