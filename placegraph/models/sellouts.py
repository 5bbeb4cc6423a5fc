"""Sell-out risk prediction for shows."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    percentile,
    unix_date,
)

from placegraph.workspace import stage

HORIZON_DAYS = 3

_FEATURES = ["urgency", "has_pace"]
_SALES_RATE_WINDOW_DAYS = 7
_MIN_SALES_RATE = (
    0.1  # Seats per day; keeps the log ratio finite for shows with no sales
)
_MAX_URGENCY = 1.5
_FALLBACK_SLOPE = 4.0


def predict_sellout_risk(
    snapshots: DataFrame, target_date: Column, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the `risk` of selling out by `target_date` for shows with seats left at the cutoff.

    The cutoff is `horizon` days before `target_date`. A logistic regression is trained on all
    windows of that length that ended by the cutoff. Later data is used only to report the actual
    `sold_out` outcome.
    """
    cutoff = date_sub(target_date, horizon)
    date = col("snapshot_date")
    examples = stage(
        _build_features_and_labels(snapshots, horizon).withColumn(
            "days_to_cutoff", datediff(cutoff, date)
        )
    )
    training = examples.filter(
        (col("days_to_cutoff") >= horizon) & col("sold_out").isNotNull()
    )
    risk = 1 / (1 + exp(-_fit_log_odds(training)))
    at_cutoff = examples.filter(col("days_to_cutoff") == 0)
    return at_cutoff.select("id", "seats", risk.alias("risk"), "sold_out")


def _fit_log_odds(training: DataFrame) -> Column:
    """Fit a logistic regression and return its log-odds as a column expression."""
    if training.select("sold_out").distinct().count() < 2:
        # Fitting needs both classes, so fall back to assuming a constant sales rate.
        return _FALLBACK_SLOPE * col("urgency")
    examples = training.select(
        array_to_vector(array(*_FEATURES)).alias("features"),
        col("sold_out").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(examples)
    terms = (
        float(weight) * col(name) for weight, name in zip(model.coefficients, _FEATURES)
    )
    return sum(terms, lit(model.intercept))


def _build_features_and_labels(snapshots: DataFrame, horizon: int) -> DataFrame:
    """Build trailing features and the label `horizon` days ahead for snapshots with seats left.

    The sales rate is a rolling median, since a single misreported count would distort a mean.
    """
    day = unix_date("snapshot_date")
    show_window = Window.partitionBy("id").orderBy("day")  # One snapshot per date
    seats_sold = lag("seats").over(show_window) - col("seats")
    elapsed_days = col("day") - lag("day").over(show_window)
    trailing_window = show_window.rangeBetween(-_SALES_RATE_WINDOW_DAYS, 0)
    label_window = show_window.rangeBetween(horizon, horizon)
    expected_sales = horizon * greatest("pace", lit(_MIN_SALES_RATE))
    urgency = least(log(expected_sales / col("seats")), lit(_MAX_URGENCY))
    return (
        snapshots.withColumn("day", day)
        .withColumn("daily_sales", seats_sold / elapsed_days)
        .withColumns(
            {
                "pace": percentile("daily_sales", 0.5).over(trailing_window),
                "sold_out": F.max("seats").over(label_window) == 0,
            }
        )
        .filter(col("seats") > 0)
        .select(
            "id",
            "snapshot_date",
            "seats",
            "sold_out",
            greatest(urgency, lit(-_MAX_URGENCY)).alias("urgency"),
            col("pace").isNotNull().cast("double").alias("has_pace"),
        )
    )
