"""Detect near-duplicate places listed under different ids."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, levenshtein, pandas_udf, regexp_replace

from placegraph.operators.spatial import radius_join
from placegraph.workspace import stage


def normalise_name(name: Column) -> Column:
    """Normalise a name to lower-case letters and digits, without accents."""

    # Spark has no built-in Unicode normalisation.
    @pandas_udf("string")
    def to_lowercase_nfd(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD").str.lower()

    return regexp_replace(to_lowercase_nfd(name), r"[^\p{L}\p{Nd}]+", "")


def find_near_duplicates(
    venues: DataFrame, radius_m: float = 100.0, max_edits: int = 2
) -> DataFrame:
    """Find pairs of nearby venues with similar normalised names.

    Names are compared only for pairs from the spatial join, and the Levenshtein computation stops
    once it exceeds `max_edits`, so very long names remain cheap to compare.
    """
    named_venues = stage(
        venues.select("id", normalise_name(col("name")).alias("name"), "lat", "lon")
    )
    named_venues = named_venues.where(col("name") != "")
    pairs = radius_join(
        named_venues.toDF("venue_a", "name_a", "lat", "lon"),
        named_venues.toDF("venue_b", "name_b", "lat", "lon"),
        radius_m,
    )
    edit_distance = levenshtein("name_a", "name_b", max_edits)
    return (
        pairs.where(col("venue_a") < col("venue_b"))
        .select("venue_a", "venue_b", edit_distance.alias("edits"), "distance_m")
        .where(col("edits") >= 0)
    )
