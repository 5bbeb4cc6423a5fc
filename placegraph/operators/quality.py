"""Data quality checks for raw snapshots. Checks report violations without filtering records.

`raw` maps dataset names to the DataFrames to check. Each check scans a dataset once, regardless
of how many rules it evaluates.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from placegraph.domain import (
    CATEGORY_WEIGHTS,
    FESTIVAL_END,
    FESTIVAL_START,
    PLACE_DATASETS,
)
from placegraph.functions import text
from placegraph.operators.cleaning import is_within_town_bounds, typed_value, with_town
from placegraph.operators.relational import union_all
from placegraph.sources import frames

UNIQUE_FIELDS = {
    "shows": ("id", "external_id"),
    "venues": ("id",),
    "parkings": ("id",),
    "bike_stations": ("id",),
    "bus_stops": ("id",),
}

# The fields that every raw record must have.
REQUIRED_FIELDS = {
    "shows": (
        "id external_id title category venue_id date_start date_end time_start duration_minutes "
        "price_min price_max remaining_seats pmr_accessible"
    ).split(),
    "venues": "id name address city lat lon type capacity pmr_accessible".split(),
    "parkings": "id name address lat lon capacity pmr_spots hourly_rate_eur open_24h".split(),
    "bike_stations": "id name lat lon capacity available_bikes available_docks".split(),
    "bus_stops": "id name lat lon lines pmr_accessible shelter".split(),
}

# Range checks: fields that must be positive, non-negative or within the festival dates.
POSITIVE_FIELDS = {
    "shows": ("duration_minutes",),
    "venues": ("capacity",),
    "parkings": ("capacity",),
}
NON_NEGATIVE_FIELDS = {
    "shows": ("price_min", "remaining_seats"),
    "parkings": ("hourly_rate",),
    "bike_stations": ("available_bikes",),
}
FESTIVAL_DATE_FIELDS = {"shows": ("date_start", "date_end")}

CROSS_CHECKED_DATASETS = ("shows", "venues", "bike_stations")

# Minimum expected record counts per town.
EXPECTED_COUNTS = {
    "shows": 60,
    "venues": 25,
    "parkings": 15,
    "bike_stations": 12,
    "bus_stops": 8,
    "free_shows": 2,
    "free_parkings": 1,
    "large_parkings": 1,
}
LARGE_PARKING_CAPACITY = 1000


class QualityRule(NamedTuple):
    """A field-level rule, evaluated where `applies` is true. A null result is a violation."""

    field: str
    holds: Column
    applies: Column | bool = True


def evaluate_rules(
    raw: Mapping[str, DataFrame], get_rules: Callable[[str], Iterable[QualityRule]]
) -> DataFrame:
    """Return the `checked` and `violations` row counts for each dataset and rule."""

    def aggregate_rule(rule: QualityRule) -> Column:
        applies = lit(rule.applies)
        return struct(
            lit(rule.field).alias("field"),
            count_if(applies).alias("checked"),
            count_if(applies & ~rule.holds.eqNullSafe(True)).alias("violations"),
        )

    return union_all(
        df.agg(
            array(*map(aggregate_rule, get_rules(dataset))).alias("findings")
        ).select(lit(dataset).alias("dataset"), inline("findings"))
        for dataset, df in raw.items()
    )


def check_required_fields(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Check that required fields are not null. Empty and unparseable values count as present."""

    def get_rules(dataset: str) -> Iterable[QualityRule]:
        return (
            QualityRule(name, col(name).isNotNull())
            for name in REQUIRED_FIELDS[dataset]
        )

    return evaluate_rules(raw, get_rules)


def check_ranges(raw: Mapping[str, DataFrame], towns: DataFrame) -> DataFrame:
    """Check that parseable coordinates, counts, prices and dates are in their allowed ranges."""
    range_checks = (
        (POSITIVE_FIELDS, lambda value: value > 0),
        (NON_NEGATIVE_FIELDS, lambda value: value >= 0),
        (
            FESTIVAL_DATE_FIELDS,
            lambda value: value.between(FESTIVAL_START, FESTIVAL_END),
        ),
    )

    def get_rules(dataset: str) -> Iterable[QualityRule]:
        if dataset in PLACE_DATASETS:
            has_coordinates = col("lat").isNotNull() & col("lon").isNotNull()
            yield QualityRule("coordinates", is_within_town_bounds(), has_coordinates)
        for fields, in_range in range_checks:
            for name in fields.get(dataset, ()):
                value = typed_value(dataset, name)
                yield QualityRule(name, in_range(value), value.isNotNull())

    return evaluate_rules(_with_towns(raw, towns), get_rules)


def check_domains_and_formats(
    raw: Mapping[str, DataFrame], towns: DataFrame
) -> DataFrame:
    """Check categories, town reference values, date and time formats, flags and bus line lists."""
    accessibility_rule = QualityRule(
        "pmr_accessible", col("pmr_accessible").isNotNull()
    )
    rules = {
        "shows": [
            QualityRule("category", col("category").isin(*CATEGORY_WEIGHTS)),
            QualityRule("date_start", col("date_start").rlike(text.DATE_PATTERN)),
            QualityRule("date_end", col("date_end").rlike(text.DATE_PATTERN)),
            QualityRule("time_start", col("time_start").rlike(text.TIME_PATTERN)),
            accessibility_rule,
        ],
        "venues": [
            QualityRule("city", col("city") == col("town.name")),
            QualityRule("postal_code", col("postal_code") == col("town.postal_code")),
            accessibility_rule,
        ],
        "parkings": [QualityRule("open_24h", col("open_24h").isNotNull())],
        "bike_stations": [
            QualityRule("network", col("network") == col("town.bike_network"))
        ],
        "bus_stops": [QualityRule("lines", array_size("lines") > 0)],
    }
    return evaluate_rules(_with_towns(raw, towns), rules.get)


def check_unique_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicates beyond the first row (`violations`) and duplicated values per key field."""
    key_values = union_all(
        df.select(lit(dataset).alias("dataset"), *UNIQUE_FIELDS[dataset]).unpivot(
            "dataset", None, "field", "value"
        )
        for dataset, df in raw.items()
    )
    key_fields = frames.create_report_df(
        key_values.sparkSession,
        [(dataset, name) for dataset in raw for name in UNIQUE_FIELDS[dataset]],
        {"dataset": "string", "field": "string"},
    )
    counts = (
        key_values.filter(col("value").isNotNull())
        .groupBy("dataset", "field", "value")
        .count()
    )
    return (
        union_all([counts, key_fields])
        .groupBy("dataset", "field")
        .agg(
            zeroifnull(F.sum("count")).alias("checked"),
            zeroifnull(F.sum(col("count") - 1)).alias("violations"),
            count_if(col("count") > 1).alias("repeated_values"),
        )
    )


def check_cross_field_rules(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per record and violated cross-field `rule`, ignoring unparseable values."""
    show, venue, station = (
        partial(typed_value, name) for name in CROSS_CHECKED_DATASETS
    )
    total_docks = station("available_bikes").cast("bigint") + station("available_docks")
    violation_conditions = {
        "shows": {
            "date_order": show("date_start") > show("date_end"),
            "price_order": show("price_min") > show("price_max"),
        },
        "venues": {
            "pmr_spots": ~venue("pmr_accessible").eqNullSafe(True)
            & (venue("pmr_spots") != 0)
        },
        "bike_stations": {"dock_sum": total_docks != station("capacity")},
    }
    return union_all(
        raw[dataset].select(
            lit(dataset).alias("dataset"),
            _explode_condition_names(conditions).alias("rule"),
            "record_no",
            "town_id",
            "id",
        )
        for dataset, conditions in violation_conditions.items()
    ).filter(col("rule").isNotNull())


def find_missing_venues(
    shows: DataFrame, venues: DataFrame, latest_raw: DataFrame, all_raw: DataFrame
) -> DataFrame:
    """Return venue ids referenced by shows but missing from the clean venues, with a `cause`.

    The cause is "rejected" if cleaning dropped the venue, "withdrawn" if it appears only in older
    snapshots, and "unknown" if it appears in no snapshot.
    """
    missing = (
        shows.groupBy("venue_id")
        .agg(count("*").alias("shows"), F.min("id").alias("first_show_id"))
        .join(venues.select(col("id").alias("venue_id")), "venue_id", "left_anti")
    )
    raw_venue_ids = union_all(
        df.select(col("id").alias("venue_id"), lit(is_latest).alias("is_newest"))
        for df, is_latest in ((latest_raw, True), (all_raw, False))
    )
    causes = raw_venue_ids.groupBy("venue_id").agg(
        when(bool_or("is_newest"), "rejected").otherwise("withdrawn").alias("cause")
    )
    return missing.join(causes, "venue_id", "left").fillna({"cause": "unknown"})


def check_category_distribution(shows: DataFrame) -> DataFrame:
    """Compare actual and expected show counts per town and category (`other` if unrecognised)."""
    weights = {**CATEGORY_WEIGHTS, "other": 0}
    category = col("category")
    normalised_category = when(category.isin(*CATEGORY_WEIGHTS), category).otherwise(
        "other"
    )
    total = count("*")
    category_stats = (
        struct(
            lit(name).alias("category"),
            count_if(normalised_category == name).alias("shows"),
            (count_if(normalised_category == name) / total).alias("share"),
            (total * weight / sum(weights.values())).alias("expected"),
        )
        for name, weight in weights.items()
    )
    per_town = shows.groupBy("town_id").agg(array(*category_stats).alias("mix"))
    return per_town.select("town_id", inline("mix"))


def check_expected_counts(
    raw: Mapping[str, DataFrame],
    towns: DataFrame,
    expected: Mapping[str, int] = EXPECTED_COUNTS,
) -> DataFrame:
    """Return the `observed` count, `expected` minimum and `passed` flag per town and rule."""
    show = partial(typed_value, "shows")
    parking = partial(typed_value, "parkings")
    conditions = {dataset: {dataset: lit(True)} for dataset in raw}
    conditions["shows"]["free_shows"] = (show("price_min") == 0) & (
        show("price_max") == 0
    )
    conditions["parkings"]["free_parkings"] = parking("hourly_rate") == 0
    conditions["parkings"]["large_parkings"] = (
        parking("capacity") >= LARGE_PARKING_CAPACITY
    )

    matches = union_all(
        df.select(
            "town_id", _explode_condition_names(conditions[dataset]).alias("rule")
        )
        for dataset, df in raw.items()
    )
    return (
        towns.select("town_id", explode(lit(list(expected))).alias("rule"))
        .join(matches.groupBy("town_id", "rule").count(), ["town_id", "rule"], "left")
        .select(
            "town_id",
            "rule",
            zeroifnull("count").alias("observed"),
            text.look_up(col("rule"), expected).cast("bigint").alias("expected"),
        )
        .withColumn("passed", col("observed") >= col("expected"))
    )


def _explode_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Explode to one row per condition, holding its name if it is true and null otherwise."""
    return explode(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _with_towns(raw: Mapping[str, DataFrame], towns: DataFrame) -> dict[str, DataFrame]:
    return {
        dataset: with_town(df, towns) if dataset in PLACE_DATASETS else df
        for dataset, df in raw.items()
    }
