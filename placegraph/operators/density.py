"""Aggregate counts by grid cell for heat maps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, zeroifnull

from placegraph.domain import DATASETS, PLACE_DATASETS
from placegraph.operators.access import count_shows_per_venue
from placegraph.operators.relational import union_all

CELL_SIZES_MICRODEGREES = (100_000, 10_000, 1_000)


def count_by_cell(
    tables: Mapping[str, DataFrame], cell_sizes: Sequence[int] = CELL_SIZES_MICRODEGREES
) -> DataFrame:
    """Count each clean dataset's rows per cell size and non-empty cell.

    Shows use their venue's coordinates.
    """
    places = {name: tables[name].select("id", "lat", "lon") for name in PLACE_DATASETS}
    show_counts = count_shows_per_venue(tables["shows"]).withColumnRenamed(
        "venue_id", "id"
    )
    places["venues"] = places["venues"].join(show_counts, "id", "left")

    def to_microdegrees(axis: str) -> Column:
        return F.round(col(axis) * 1e6).alias(axis)

    def to_cell_index(axis: str) -> Column:
        return floor(col(axis) / col("cell_size")).cast("int")

    return (
        union_all(df.withColumn(name, lit(1)) for name, df in places.items())
        .select(to_microdegrees("lat"), to_microdegrees("lon"), *DATASETS)
        .withColumn("cell_size", explode(lit(list(cell_sizes))))
        .groupBy(
            "cell_size",
            to_cell_index("lat").alias("cell_y"),
            to_cell_index("lon").alias("cell_x"),
        )
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in DATASETS))
    )
