"""Series aligned to one trading calendar, and a volume model of each series' own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.fields import finite_or_null
from tickwise.operators.joins import join_lookup
from tickwise.operators.training import FEATURES

MIN_TRAINING_EXAMPLES = 30
TEST_PART = 5
# Features whose squared correlation exceeds this are taken for linear functions of each other.
COLLINEAR = 1 - 1e-12


def trading_day_panel(bars: DataFrame) -> DataFrame:
    """One row per series and trading day between the series' first and last bar.

    ``bars`` has one bar per series and date; a trading day is one on which any
    series has a bar. Volume is the day's own. Adj_Close is the latest finite
    one so far, and price_age the trading days since then; both are NULL before
    the first. The calendar limits the rows of every series, so none is too long
    for one task.
    """
    days = bars.select("Date").distinct().withColumn("day", F.row_number().over(Window.orderBy("Date")))
    dated = join_lookup(bars.select("source_file", "Date", "Volume", "Adj_Close"), days, "Date").drop("Date")
    spans = dated.groupBy("source_file").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    rows = join_lookup(spans.join(dated.withColumn("has_bar", F.lit(True)), ["source_file", "day"], "left"), days, "day")
    so_far = Window.partitionBy("source_file").orderBy("day")
    price = finite_or_null(F.col("Adj_Close"))
    priced = F.last(F.when(price.isNotNull(), F.struct(price.alias("price"), "day")), ignorenulls=True).over(so_far)
    return rows.withColumn("priced", priced).select(
        "source_file",
        "Date",
        F.coalesce("has_bar", F.lit(False)).alias("has_bar"),
        "Volume",
        F.col("priced.price").alias("Adj_Close"),
        (F.col("day") - F.col("priced.day")).cast("bigint").alias("price_age"),
    )


def with_latest_held_out(examples: DataFrame) -> DataFrame:
    """Adds ``is_test``: the latest fifth of each series' examples, rounded down."""
    series = Window.partitionBy("source_file")
    latest = F.row_number().over(series.orderBy(F.desc("Date")))
    return examples.withColumn("is_test", latest <= F.floor(F.count("*").over(series) / TEST_PART))


def fit_series_models(examples: DataFrame) -> DataFrame:
    """Least-squares coefficients of each series' label on the two features, from its training examples.

    All series are fitted by one aggregation of means and central moments. A
    feature that is constant, or a linear function of the one before it, has the
    coefficient 0. Columns: source_file, n_train, n_test, intercept and one
    coefficient per feature, which are NULL with too few training examples.
    """
    x, z = (F.when(~F.col("is_test"), F.col("features")[i]) for i in range(2))
    y = F.when(~F.col("is_test"), F.col("label"))
    moments = examples.groupBy("source_file").agg(
        F.count(y).alias("n_train"),
        F.count(F.when(F.col("is_test"), 1)).alias("n_test"),
        *[F.avg(value).alias(name) for name, value in {"x": x, "z": z, "y": y}.items()],
        (F.min(x) == F.max(x)).alias("x_constant"),
        (F.min(z) == F.max(z)).alias("z_constant"),
        F.var_pop(x).alias("xx"),
        F.var_pop(z).alias("zz"),
        F.covar_pop(x, z).alias("xz"),
        F.covar_pop(x, y).alias("xy"),
        F.covar_pop(z, y).alias("zy"),
    )
    xx, zz, xz, xy, zy = (F.col(name) for name in ("xx", "zz", "xz", "xy", "zy"))
    rest = xx * zz - xz * xz
    only_x = F.col("z_constant") | (~F.col("x_constant") & (xz * xz > COLLINEAR * xx * zz))

    def ratio(above: Column, below: Column) -> Column:
        return F.try_divide(above, below)

    slopes = {
        "slope_x": F.when(F.col("x_constant"), 0.0).when(only_x, ratio(xy, xx)).otherwise(ratio(xy * zz - zy * xz, rest)),
        "slope_z": F.when(only_x, 0.0).when(F.col("x_constant"), ratio(zy, zz)).otherwise(ratio(zy * xx - xy * xz, rest)),
    }
    fitted = moments.withColumns(slopes)
    enough = F.col("n_train") >= MIN_TRAINING_EXAMPLES
    intercept = F.col("y") - F.col("slope_x") * F.col("x") - F.col("slope_z") * F.col("z")
    return fitted.select(
        "source_file",
        "n_train",
        "n_test",
        F.when(enough, intercept).alias("intercept"),
        *[F.when(enough, F.col(slope)).alias(f"{name}_coefficient") for slope, name in zip(slopes, FEATURES, strict=True)],
    )


def predicted(features: list[Column]) -> Column:
    """The value of a row's own series model at ``features``."""
    terms = [F.col(f"{name}_coefficient") * value for name, value in zip(FEATURES, features, strict=True)]
    return F.col("intercept") + terms[0] + terms[1]
