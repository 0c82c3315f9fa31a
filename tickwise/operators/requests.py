"""Request-log operators: de-duplication, parsing and traffic reports.

The log holds retries (same request_id, received later) and double log
lines. Picking one row per request is an aggregation of
``min(struct(order keys..., payload...))``, which Spark pre-aggregates
map-side, so a request logged a million times never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.fields import WHITESPACE, finite_or_null
from tickwise.functions.requests import (
    FEATURE_PARAMS,
    is_prediction,
    named_pair,
    number,
    pair_value,
    query_pairs,
    url_path,
)

# Quantiles of client-sent features compared with the training range.
REQUEST_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
QUANTILE_ACCURACY = 10_000


def first_copy() -> Column:
    """The copy received first; ties go to the one logged first, then by url, method and client."""
    return F.min(F.struct("received_at", "logged_at", "url", "method", "client_id"))


def arrival_state(log: DataFrame) -> DataFrame:
    """Per request_id: the first copy (struct ``f``), the copy count and the last arrival.

    Every part merges associatively, so the same aggregation serves a batch
    and a stream whose state is updated batch by batch.
    """
    return log.groupBy("request_id").agg(
        first_copy().alias("f"),
        F.count(F.lit(1)).alias("copies"),
        F.max("received_at").alias("last_received_at"),
    )


def flatten_arrivals(agg: DataFrame) -> DataFrame:
    return agg.select(
        "request_id",
        "f.received_at",
        "f.logged_at",
        "f.client_id",
        "f.method",
        "f.url",
        "copies",
        "last_received_at",
    )


def first_arrivals(log: DataFrame) -> DataFrame:
    """One row per request_id: its earliest arrival, with copy count and last arrival.

    Ties on received_at go to the earliest logged_at, then the smallest url,
    then the smallest method.
    """
    return flatten_arrivals(arrival_state(log))


def prediction_calls(log: DataFrame) -> DataFrame:
    """Log rows that are prediction requests: GET calls of exactly '/predict'."""
    return log.filter(is_prediction(F.col("method"), F.col("url")))


def first_prediction_arrivals(calls: DataFrame) -> DataFrame:
    """Per request_id, the copy received first (then logged first, then smallest url)."""
    return calls.groupBy("request_id").agg(
        F.min(F.struct("received_at", "logged_at", "url", "client_id")).alias("f")
    )


def read_features(first: DataFrame) -> DataFrame:
    """The two features of each request's chosen copy, or why they could not be read.

    Expects request_id and a struct ``f`` with received_at, url and client_id.
    ``error`` is 'missing' when a feature name is absent, else 'invalid'
    when a value is not a finite number, else NULL.
    """
    # One projection per step: Spark computes a column of an earlier projection once,
    # but an expression within one as often as it is written.
    parsed = first.select(
        "request_id",
        F.col("f.received_at").alias("received_at"),
        F.col("f.client_id").alias("client_id"),
        query_pairs(F.col("f.url")).alias("_pairs"),
    )
    parsed = parsed.withColumns({p: named_pair(F.col("_pairs"), p) for p in FEATURE_PARAMS}).drop("_pairs")
    parsed = parsed.withColumns({p: F.btrim(pair_value(F.col(p)), F.lit(WHITESPACE)) for p in FEATURE_PARAMS})
    missing = F.greatest(*[F.col(p).isNull() for p in FEATURE_PARAMS])
    parsed = parsed.withColumns({"_missing": missing, **{p: number(F.col(p)) for p in FEATURE_PARAMS}})
    parsed = parsed.withColumns({p: finite_or_null(F.col(p)) for p in FEATURE_PARAMS})
    invalid = F.greatest(*[F.col(p).isNull() for p in FEATURE_PARAMS])
    parsed = parsed.withColumn("error", F.when(F.col("_missing"), F.lit("missing")).when(invalid, F.lit("invalid")))
    return parsed.select(
        "request_id",
        "received_at",
        "client_id",
        *[F.when(F.col("error").isNull(), F.col(p)).alias(p) for p in FEATURE_PARAMS],
        "error",
    )


def parse_predictions(log: DataFrame) -> DataFrame:
    """One row per prediction request: its two features, or why they could not be read."""
    return read_features(first_prediction_arrivals(prediction_calls(log)))


def parse_errors_by_day(parsed: DataFrame) -> DataFrame:
    """Bad prediction requests per UTC day, client and error."""
    return (
        parsed.filter(F.col("error").isNotNull())
        .groupBy(F.to_date("received_at").alias("day"), "client_id", "error")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def requests_by_client_daily(first: DataFrame) -> DataFrame:
    """Requests per UTC day and client, with prediction calls and the client's share of the day."""
    daily = first.groupBy(F.to_date("received_at").alias("day"), "client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_prediction(F.col("method"), F.col("url")), 1)).alias("predict_requests"),
    )
    # Day totals have one row per day, bounded by the log's time span, so
    # they are broadcast back; no task has to hold every client of a day.
    totals = daily.groupBy("day").agg(F.sum("requests").alias("_day_total"))
    return daily.join(F.broadcast(totals), "day").select(
        "day", "client_id", "requests", "predict_requests", (F.col("requests") / F.col("_day_total")).alias("share")
    )


def requests_by_route(log: DataFrame) -> DataFrame:
    """Logged calls per route and method, with distinct request ids."""
    return log.groupBy(url_path(F.col("url")).alias("path"), "method").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_distinct("request_id").alias("distinct_requests"),
    )


def lateness_by_day(log: DataFrame) -> DataFrame:
    """How late log lines are written after the request arrived, per UTC day of logging."""
    lag = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("logged_at")) / F.lit(1_000_000.0)
    return (
        log.select(F.to_date("logged_at").alias("day"), lag.alias("lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag") > 60, 1)).alias("late_1m"),
            F.count(F.when(F.col("lag") > 3600, 1)).alias("late_1h"),
            F.count(F.when(F.col("lag") > 86400, 1)).alias("late_1d"),
            F.max("lag").alias("max_lag_s"),
        )
    )


def distinct_clients_daily(log: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct clients per UTC day of arrival (HyperLogLog++ sketches)."""
    return log.groupBy(F.to_date("received_at").alias("day")).agg(
        F.approx_count_distinct("client_id", relative_error).alias("approx_clients")
    )


def feature_quantiles(parsed: DataFrame, quantiles=REQUEST_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of each feature over valid requests."""
    valid = parsed.filter(F.col("error").isNull())
    long = valid.select(
        F.explode(
            F.array(*[F.struct(F.lit(p).alias("feature"), F.col(p).alias("value")) for p in FEATURE_PARAMS])
        ).alias("x")
    ).select("x.feature", "x.value")
    agg = long.groupBy("feature").agg(F.percentile_approx("value", list(quantiles), accuracy).alias("values"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(
        "feature", F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("p")
    ).select("feature", F.col("p.q").alias("q"), F.col("p.value").alias("value"))


def out_of_range_by_day(parsed: DataFrame, training: DataFrame) -> DataFrame:
    """Share of valid requests per day with a feature outside its training range.

    The range bounds come from one scalar sub-query (a single pass over the
    training rows), inlined into the aggregation; no join.
    """
    ranges = training.select(
        F.struct(
            *[
                agg(F.col("features")[i]).alias(f"{name}_{i}")
                for i in range(len(FEATURE_PARAMS))
                for name, agg in (("lo", F.min), ("hi", F.max))
            ]
        )
    ).scalar()
    outside = F.greatest(
        *[
            (F.col(p) < ranges[f"lo_{i}"]) | (F.col(p) > ranges[f"hi_{i}"])
            for i, p in enumerate(FEATURE_PARAMS)
        ]
    )
    return (
        parsed.filter(F.col("error").isNull())
        .groupBy(F.to_date("received_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("valid"),
            F.count(F.when(outside, 1)).alias("out_of_range"),
        )
        .withColumn("share", F.col("out_of_range") / F.col("valid"))
    )
