"""Programme counts and price statistics, with subtotals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    struct,
    when,
)

from placegraph.operators import calendar
from placegraph.operators.relational import lookup_join, with_running_totals
from placegraph.workspace import stage

# Grouping columns for each aggregation level of the summary.
DAILY_GROUPING_SETS = {
    "town_day": ("town_id", "day"),
    "day_category": ("day", "category"),
}
OVERALL_GROUPING_SETS = {"town": ("town_id",), "category": ("category",), "all": ()}

_GROUP_COLUMNS = {"town_id": "bigint", "day": "date", "category": "string"}


def summarise_programme(shows: DataFrame) -> DataFrame:
    """Compute performance, show, venue and free performance counts and median price per group.

    Spark's built-in exact median collects all of a group's values in one task. Instead, the exact
    median is derived from the cumulative weights of the distinct prices, computed in parallel.
    """
    expanded = _expand_grouping_sets(shows)
    weight = col("weight")
    group_counts = expanded.groupBy("group").agg(
        F.sum(weight).alias("performances"),
        count("*").alias("shows"),
        count_distinct("venue_id").alias("venues"),
        F.sum(when(col("free"), weight).otherwise(0)).alias("free_performances"),
    )
    price_weights = expanded.groupBy("group", "price_min").agg(
        F.sum(weight).alias("weight")
    )
    cumulative = with_running_totals(
        price_weights, ["group"], ["price_min"], {"up_to": weight}
    )
    midpoint = col("performances") / 2
    cumulative_weight = col("up_to")
    return (
        lookup_join(cumulative, group_counts, ["group"])
        .filter(midpoint.between(cumulative_weight - weight, cumulative_weight))
        .groupBy(*group_counts.columns)
        .agg(avg("price_min").alias("median_price"))
        .select("group.*", *group_counts.drop("group").columns, "median_price")
    )


def _expand_grouping_sets(shows: DataFrame) -> DataFrame:
    """Return one row per group and show, with its performance count in that group as `weight`."""
    is_free = ((col("price_min") == 0) & (col("price_max") == 0)).alias("free")
    runs = stage(
        calendar.get_show_runs(shows).select(
            "town_id",
            "category",
            "first_day",
            "last_day",
            "venue_id",
            "price_min",
            is_free,
        )
    )

    def expand(
        df: DataFrame, levels: dict[str, tuple[str, ...]], weight: Column
    ) -> DataFrame:
        group = explode(array(*(_group_key(*level) for level in levels.items()))).alias(
            "group"
        )
        return df.select(group, "venue_id", "price_min", "free", weight.alias("weight"))

    overall = expand(runs, OVERALL_GROUPING_SETS, datediff("last_day", "first_day") + 1)
    return overall.unionByName(
        expand(calendar.explode_run_days(runs), DAILY_GROUPING_SETS, lit(1))
    )


def _group_key(level: str, grouping_columns: tuple[str, ...]) -> Column:
    fields = (
        (col(name) if name in grouping_columns else lit(None).cast(data_type)).alias(
            name
        )
        for name, data_type in _GROUP_COLUMNS.items()
    )
    return struct(lit(level).alias("level"), *fields)
