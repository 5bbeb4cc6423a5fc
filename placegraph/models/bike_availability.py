"""Bike availability forecasts based on each station's daily seasonality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    get,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from placegraph.functions import clock
from placegraph.operators.relational import lookup_join
from placegraph.workspace import stage

# Smoothing kernel: the weight of a reading in its own hour and in the adjacent hours.
_HOUR_WEIGHTS = {-1: 0.4, 0: 1.0, 1: 0.4}

# Weight, in readings, of the station's overall mean. This prior covers hours with no data.
_PRIOR_WEIGHT = 0.2


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each station's mean bike count (`baseline`) and expected hourly `fill` ratios."""
    hour = floor(clock.hour_of_day("polled_at"))
    hourly = readings.groupBy("station_id", hour.alias("hour")).agg(
        count("*").alias("readings"),
        F.sum("available_bikes").alias("bikes"),
        F.sum(col("available_bikes") / col("bike_stands")).alias("fills"),
    )

    def estimate_fill(target_hour: Column) -> Column:
        neighbours = [
            (weight, try_element_at("hours", pmod(target_hour + offset, lit(24))))
            for offset, weight in _HOUR_WEIGHTS.items()
        ]

        def weighted_sum(field: str) -> Column:
            return sum(
                weight * zeroifnull(totals[field]) for weight, totals in neighbours
            )

        prior = _PRIOR_WEIGHT * col("mean_fill")
        return (weighted_sum("fills") + prior) / (
            weighted_sum("readings") + _PRIOR_WEIGHT
        )

    by_hour = map_from_entries(
        collect_list(struct("hour", struct("readings", "fills")))
    )
    return (
        hourly.groupBy("station_id")
        .agg(
            (F.sum("bikes") / F.sum("readings")).alias("baseline"),
            (F.sum("fills") / F.sum("readings")).alias("mean_fill"),
            by_hour.alias("hours"),
        )
        .select(
            "station_id",
            "baseline",
            transform(sequence(lit(0), lit(23)), estimate_fill).alias("fill"),
        )
    )


def predict(targets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `baseline` and `predicted` bikes for each `station_id`, `polled_at` and `bike_stands`."""
    # Hourly fill ratios apply at the midpoint of the hour; interpolate linearly between midpoints.
    position = clock.hour_of_day("polled_at") - 0.5
    lower_hour = floor(position)
    before, after = (
        get("fill", pmod(lower_hour + n, lit(24)).cast("int")) for n in (0, 1)
    )
    fill = least(before + (after - before) * (position - lower_hour), lit(1.0))
    return (
        lookup_join(targets, profiles, ["station_id"])
        .withColumn("predicted", fill * col("bike_stands"))
        .drop("fill")
    )


def backtest_last_day(readings: DataFrame) -> DataFrame:
    """Forecast the last day of readings using profiles fitted on all earlier days."""
    readings = stage(readings)
    cutoff = readings.agg(clock.floor_to(F.max("polled_at"), clock.DAY)).scalar()
    is_train = col("polled_at") < cutoff
    return predict(
        readings.filter(~is_train), daily_profiles(readings.filter(is_train))
    ).select(
        "station_id",
        "polled_at",
        col("available_bikes").alias("actual"),
        "baseline",
        "predicted",
    )
