"""Venue segmentation by capacity, show count and nearby transport."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, greatest, lit, log1p

from placegraph.domain import POI_DATASETS
from placegraph.operators.access import count_shows_per_venue
from placegraph.workspace import stage_with_count

FEATURE_COLUMNS = ("capacity", "shows", *POI_DATASETS.values())


def segment_venues(
    venue_transport: DataFrame, shows: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return the features and k-means `segment` of each venue from `summarise_venue_transport`.

    The five features are long-tailed counts, so they are log-transformed and standardised.
    """
    venues, venue_count = stage_with_count(
        venue_transport.join(count_shows_per_venue(shows), "venue_id", "left").select(
            "venue_id",
            *(greatest(name, lit(0)).alias(name) for name in FEATURE_COLUMNS)
        )
    )
    if not venue_count:
        return venues.withColumn("segment", lit(0))
    examples = venues.withColumn(
        "logs", array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    )
    model = Pipeline(
        stages=[
            StandardScaler(inputCol="logs", outputCol="features", withMean=True),
            KMeans(
                k=num_segments,
                predictionCol="segment",
                seed=seed,
                maxIter=100,
                tol=0.005,
            ),
        ]
    ).fit(examples)
    return model.transform(examples).select("venue_id", *FEATURE_COLUMNS, "segment")
