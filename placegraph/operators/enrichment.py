"""Enrich shows with venue details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, sort_array, struct

from placegraph import schemas
from placegraph.operators.relational import lookup_join


def with_venue(shows: DataFrame, venues: DataFrame) -> DataFrame:
    """Add six `venue_*` columns to every show; they are null if its venue is unknown."""
    venue_details = venues.select(
        col("id").alias("venue_id"), *_prefix_venue_columns(*schemas.VENUE_DETAILS)
    )
    enriched_df = lookup_join(shows, venue_details, ["venue_id"], "left")
    return enriched_df.select(*shows.columns, *venue_details.drop("venue_id").columns)


def with_venue_as_of(shows: DataFrame, history: DataFrame) -> DataFrame:
    """Join each show to the venue version valid as of its `snapshot_date`.

    A venue has at most one version per date, so its full history fits in one row and the join
    does not fan out, regardless of how many shows the venue has.
    """
    version = struct(
        "valid_from", *_prefix_venue_columns("version", *schemas.VENUE_DETAILS)
    )
    versions_by_venue = history.groupBy(col("id").alias("venue_id")).agg(
        sort_array(collect_list(version), asc=False).alias("versions")
    )
    versions_to_date = F.filter(
        "versions", lambda v: v["valid_from"] <= col("snapshot_date")
    )
    return (
        lookup_join(shows, versions_by_venue, ["venue_id"], "left")
        .withColumn("venue", get(versions_to_date, 0))
        .select(*shows.columns, "venue.*")
        .drop("valid_from")
    )


def _prefix_venue_columns(*names: str) -> list[Column]:
    return [col(name).alias(f"venue_{name}") for name in names]
