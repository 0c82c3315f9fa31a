"""Jobs over the prediction service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import requests, training
from tickwise.plans import archive
from tickwise.sources import tables


def first_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request id, retries and double log lines collapsed to the first arrival."""
    return requests.first_arrivals(tables.score_requests(spark, tables_dir))


def parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prediction request's two feature values, or the reason they could not be read."""
    return requests.parse_predictions(tables.score_requests(spark, tables_dir))


def parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad prediction requests per day, client and error."""
    return requests.parse_errors_by_day(parsed_requests(spark, tables_dir))


def requests_by_client_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests per client with their share of the day's traffic."""
    return requests.requests_by_client_daily(first_arrivals(spark, tables_dir))


def requests_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged calls per route and method."""
    return requests.requests_by_route(tables.score_requests(spark, tables_dir))


def late_request_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-line lateness per day, for sizing streaming watermarks."""
    return requests.lateness_by_day(tables.score_requests(spark, tables_dir))


def distinct_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct clients per day."""
    return requests.distinct_clients_daily(tables.score_requests(spark, tables_dir))


def request_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the feature values clients send."""
    return requests.feature_quantiles(parsed_requests(spark, tables_dir))


def out_of_range_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the share of valid requests with a feature outside the training range."""
    rows = training.training_rows(archive.stats(spark, tables_dir))
    return requests.out_of_range_by_day(parsed_requests(spark, tables_dir), rows)
