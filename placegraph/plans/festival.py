"""Cleaned views of the input tables, used as the starting point for most queries."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from placegraph.domain import (
    DATASETS,
    FESTIVAL_END,
    FESTIVAL_START,
    PLACE_DATASETS,
    POI_DATASETS,
    WALKING_M_PER_MINUTE,
    WALKING_RADIUS_M,
)
from placegraph.operators import calendar, cleaning, proximity, snapshots
from placegraph.sources.inputs import InputTables, InputLocation
from placegraph.sources.lake import Lake
from placegraph.workspace import run_concurrently, new_scratch_path, stage


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake for a query that writes intermediate tables."""
    return Lake(spark, new_scratch_path(spark, "lake"))


class FestivalData:
    """Cleans the input tables on demand, using one snapshot per town (the latest by default).

    Places are staged on first use: spatial joins read them more than once, and a staged table's
    known size lets Spark choose a join strategy. The large shows table stays lazy so that each
    query benefits from column pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: InputLocation,
        snapshot_selector: Callable[[DataFrame], DataFrame] = snapshots.newest,
    ) -> None:
        self.spark = spark
        self.inputs = InputTables(spark, data_dir)
        self._choose = snapshot_selector
        self._places: dict[str, DataFrame] = {}

    @cached_property
    def towns(self) -> DataFrame:
        return self.inputs.read("towns")

    def bronze(self, datasets: Sequence[str] = DATASETS) -> dict[str, DataFrame]:
        """Return all snapshots of each dataset, without cleaning."""
        return {dataset: self.inputs.bronze(dataset) for dataset in datasets}

    def raw(self, datasets: Sequence[str] = DATASETS) -> dict[str, DataFrame]:
        """Return each town's selected snapshot of each dataset, without cleaning."""
        return run_concurrently(self.spark, datasets, self._raw)

    def shows(self, keep: Sequence[Column | str] = ()) -> DataFrame:
        return cleaning.clean(self._raw("shows"), "shows", keep=keep)

    def places(self, datasets: Sequence[str] = PLACE_DATASETS) -> dict[str, DataFrame]:
        def clean_and_stage(dataset: str) -> DataFrame:
            return stage(cleaning.clean(self._raw(dataset), dataset, self.towns))

        uncached = [dataset for dataset in datasets if dataset not in self._places]
        self._places |= run_concurrently(self.spark, uncached, clean_and_stage)
        return {dataset: self._places[dataset] for dataset in datasets}

    def venues(self) -> DataFrame:
        return self.places(["venues"])["venues"]

    def tables(self) -> dict[str, DataFrame]:
        """Return all five cleaned tables, keyed by dataset."""
        return {"shows": self.shows(), **self.places()}

    def near_pairs(
        self,
        kinds: Sequence[str] = (*POI_DATASETS,),
        radius_m: float = WALKING_RADIUS_M,
        m_per_minute: float = WALKING_M_PER_MINUTE,
    ) -> DataFrame:
        places = self.places(["venues", *(POI_DATASETS[kind] for kind in kinds)])
        pois = proximity.union_pois(places)
        return proximity.near_pairs(places["venues"], pois, radius_m, m_per_minute)

    def station_pairs(self) -> DataFrame:
        """Return the (`venue_id`, `station_id`) pairs within walking range."""
        pairs = self.near_pairs(["bike_station"])
        return pairs.select("venue_id", "poi_id").toDF("venue_id", "station_id")

    def timed_performances(
        self, start: date = FESTIVAL_START, end: date = FESTIVAL_END
    ) -> DataFrame:
        return calendar.get_timed_performances(self.shows(), self.venues(), start, end)

    def _raw(self, dataset: str) -> DataFrame:
        return self._choose(self.inputs.bronze(dataset))
