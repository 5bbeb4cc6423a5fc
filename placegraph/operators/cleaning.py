"""Cast, validate and deduplicate raw records into Silver rows.

Validation runs before deduplication, so an invalid duplicate never replaces a valid record.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trim,
    try_subtract,
    when,
    zeroifnull,
)

from placegraph import schemas
from placegraph.domain import PLACE_DATASETS
from placegraph.functions import geo, text
from placegraph.operators.relational import first_per_key, lookup_join
from placegraph.workspace import stage


@dataclass(frozen=True)
class CleaningRules:
    """Trimming and default-value rules applied to a dataset's columns after casting."""

    trimmed: tuple[str, ...] = ("name",)
    zero_if_null: tuple[str, ...] = ()
    town_defaults: Mapping[str, str] = field(default_factory=dict)


CLEANING_RULES = {
    "shows": CleaningRules(
        trimmed=("title", "category"),
        zero_if_null=("price_min", "price_max", "remaining_seats"),
    ),
    "venues": CleaningRules(
        zero_if_null=("capacity", "pmr_spots"),
        town_defaults={"city": "name", "postal_code": "postal_code"},
    ),
    "parkings": CleaningRules(zero_if_null=("capacity", "hourly_rate")),
    "bike_stations": CleaningRules(),
    "bus_stops": CleaningRules(),
}

_PARSERS = {
    "int": text.parse_integer,
    "double": text.parse_number,
    "date": text.parse_date,
}


def raw_value(name: str) -> Column:
    """Return a field's raw value. Parking feeds use either of two names for the hourly rate."""
    return (
        coalesce("hourly_rate", "hourly_rate_eur")
        if name == "hourly_rate"
        else col(name)
    )


def typed_value(dataset: str, name: str) -> Column:
    """Cast a field to its Silver type without cleaning it. Unparseable values become null."""
    target_type = schemas.SILVER[dataset][name]
    if schemas.BRONZE[dataset][name] == target_type:
        return raw_value(name)
    return _PARSERS[target_type](raw_value(name))


def clean_value(dataset: str, name: str) -> Column:
    """Return a field's Silver value: cast, then trimmed, defaulted or derived."""
    rules = CLEANING_RULES[dataset]
    value = typed_value(dataset, name)
    if name in rules.trimmed:
        return trim(value)
    if name in rules.zero_if_null:
        return coalesce(value, lit(0))
    if name in rules.town_defaults:
        return coalesce(value, col("town")[rules.town_defaults[name]])
    if name == "available_docks":
        # Derive the count only when it is missing. A reported but unparseable count stays null.
        free_docks = try_subtract(
            typed_value(dataset, "capacity"), typed_value(dataset, "available_bikes")
        )
        return when(raw_value(name).isNull(), free_docks).otherwise(value)
    return value


def with_town(df: DataFrame, towns: DataFrame) -> DataFrame:
    """Add a `town` struct with each row's town settings; null for an unknown town."""
    settings = towns.select("town_id", struct(*towns.columns).alias("town"))
    return lookup_join(df, settings, ["town_id"], "left")


def is_within_town_bounds() -> Column:
    """Check whether a row's coordinates are inside the bounding box of its `town`."""
    return geo.in_bounding_box(col("lat"), col("lon"), col("town"))


def rejection_reason(dataset: str) -> Column:
    """Return the first validation rule that a raw record fails, or null if it is valid."""
    if dataset in PLACE_DATASETS:
        return (
            when(col("lat").isNull() | col("lon").isNull(), "no_coordinates")
            .when(~is_within_town_bounds(), "outside_box")
            .when(col("id").isNull(), "null_id")
            .when(text.is_blank(col("name")), "blank_name")
        )
    return (
        when(col("id").isNull(), "null_id")
        .when(text.is_blank(col("title")), "blank_name")
        .when(typed_value(dataset, "date_start").isNull(), "bad_date")
        .when(col("venue_id").isNull(), "null_venue")
    )


def with_rejection_reason(
    raw_df: DataFrame, dataset: str, towns: DataFrame | None
) -> DataFrame:
    """Add each record's rejection `reason`. `towns` is not required for shows."""
    df = with_town(raw_df, towns) if dataset in PLACE_DATASETS else raw_df
    return df.withColumn("reason", rejection_reason(dataset))


def get_valid_records(
    raw_df: DataFrame,
    dataset: str,
    towns: DataFrame | None = None,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return valid records with the Silver columns plus `keep`, without deduplicating."""
    columns = [
        clean_value(dataset, name).alias(name) for name in schemas.SILVER[dataset]
    ]
    return (
        with_rejection_reason(raw_df, dataset, towns)
        .filter(col("reason").isNull())
        .select(*columns, *keep)
    )


def clean(
    raw_df: DataFrame,
    dataset: str,
    towns: DataFrame | None = None,
    *,
    within: Sequence[str] = (),
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Clean and deduplicate by id, keeping the valid record with the lowest `record_no`.

    Args:
        within: columns that identify a batch; each batch is deduplicated separately.
        keep: additional columns, or expressions over the raw record, to include in the output.
    """
    batch_columns = [name for name in within if name not in schemas.SILVER[dataset]]
    arrival_order = col("record_no").alias("_arrival")
    valid_df = get_valid_records(
        raw_df, dataset, towns, [*batch_columns, *keep, arrival_order]
    )
    return first_per_key(valid_df, ["id", *within], ["_arrival"]).drop("_arrival")


def get_rejected_records(
    raw_df: DataFrame, dataset: str, towns: DataFrame | None = None
) -> DataFrame:
    """Return raw records that `clean` drops, with `reason` and, for duplicates, `kept_record_no`."""
    validated_df = with_rejection_reason(raw_df, dataset, towns).select(
        *raw_df.columns, "reason"
    )
    is_valid = col("reason").isNull()
    duplicate_ids = (
        validated_df.filter(is_valid)
        .groupBy("id")
        .agg(F.min("record_no").alias("winner"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        lookup_join(validated_df, stage(duplicate_ids), ["id"], "left")
        .filter(~is_valid | (col("record_no") != col("winner")))
        .select(
            *raw_df.columns,
            coalesce("reason", lit("duplicate")).alias("reason"),
            when(is_valid, col("winner")).alias("kept_record_no"),
        )
    )


def count_repairs(
    raw_df: DataFrame, dataset: str, towns: DataFrame | None = None
) -> DataFrame:
    """Count, per field, the values that cleaning modifies in valid records.

    `unreadable` values failed to parse, `filled` values were null after casting and received a
    default or derived value, and `trimmed` values had surrounding spaces removed.
    """

    def count_field_repairs(name: str) -> Column:
        typed = typed_value(dataset, name)
        cleaned = clean_value(dataset, name)
        return struct(
            lit(name).alias("field"),
            count("*").alias("records"),
            count_if(raw_value(name).isNotNull() & typed.isNull()).alias("unreadable"),
            count_if(typed.isNull() & cleaned.isNotNull()).alias("filled"),
            count_if(typed != cleaned).alias("trimmed"),
        )

    rules = CLEANING_RULES[dataset]
    cleaned_fields = {*rules.trimmed, *rules.town_defaults}
    repair_counts = [
        count_field_repairs(name)
        for name, data_type in schemas.SILVER[dataset].items()
        if name in cleaned_fields or data_type != schemas.BRONZE[dataset][name]
    ]
    return (
        with_rejection_reason(raw_df, dataset, towns)
        .filter(col("reason").isNull())
        .agg(array(*repair_counts).alias("tallies"))
        .select(lit(dataset).alias("dataset"), inline("tallies"))
    )


def account(
    raw_df: DataFrame, silver_df: DataFrame, dataset: str, towns: DataFrame | None
) -> DataFrame:
    """Reconcile rows read against invalid, duplicate and written row counts for each town."""
    read_counts = (
        with_rejection_reason(raw_df, dataset, towns)
        .groupBy("town_id", "snapshot_date")
        .agg(count("*").alias("rows_read"), count("reason").alias("rows_invalid"))
    )
    rows_written = zeroifnull("count")
    return read_counts.join(
        silver_df.groupBy("town_id").count(), "town_id", "left"
    ).select(
        lit(dataset).alias("dataset"),
        *read_counts.columns,
        (col("rows_read") - col("rows_invalid") - rows_written).alias("rows_duplicate"),
        rows_written.alias("rows_written"),
    )
