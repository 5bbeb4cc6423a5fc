"""The end-to-end pipeline: ingest, clean, transform and load."""

import logging
import time
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, zeroifnull

from placegraph.domain import DATASETS, EDGE_SETS, NODE_SETS, WALKING_RADIUS_M
from placegraph.jobs.clean import all_bronze, clean, clean_files
from placegraph.jobs.ingest import OnFailure, get_input_spans, ingest
from placegraph.jobs.load import load
from placegraph.jobs.transform import transform
from placegraph.operators.relational import union_all
from placegraph.sources.inputs import InputTables
from placegraph.sources.lake import Lake, ServingStores
from placegraph.workspace import releases_stages

log = logging.getLogger(__name__)

PHASES = ("ingest", "clean", "transform", "load")


class PhaseResult(NamedTuple):
    """A phase's duration and number of rows written (for load: inserted or modified)."""

    phase: str
    rows: int
    seconds: float


@releases_stages
def run_phases(
    inputs: InputTables,
    lake: Lake,
    stores: ServingStores,
    phases: Collection[str] = PHASES,
    *,
    on_failure: OnFailure = OnFailure.FALL_BACK,
    since: date | None = None,
    radius_m: float = WALKING_RADIUS_M,
    dry_run: bool = False,
    bronze_files: str | None = None,
) -> list[PhaseResult]:
    """Run the selected phases in pipeline order, stopping at the first error.

    Each phase is idempotent and needs only the stored output of earlier phases, so a failed run
    can be restarted or resumed from the failed phase. A dry run leaves the stores untouched.
    With `bronze_files`, the clean phase reads the dated JSON array files in that directory.
    """
    if unknown := set(phases) - set(PHASES):
        raise ValueError(f"Unknown phases {sorted(unknown)}; choose from {PHASES}.")

    spans = (
        {}
    )  # No phase modifies the Bronze inputs, so clean reuses the spans found by ingest.

    def run_ingest() -> int:
        if on_failure is OnFailure.FALL_BACK:
            spans.update(get_input_spans(inputs))
        batch_log = ingest(
            inputs, lake, on_failure=on_failure, since=since, spans=spans
        )
        return (
            batch_log.filter("written").agg(zeroifnull(F.sum("row_count"))).first()[0]
        )

    def run_clean() -> int:
        if bronze_files:
            return sum(clean_files(bronze_files, inputs, lake).values())
        return sum(clean(inputs, lake, spans=spans).values())

    steps = {
        "ingest": run_ingest,
        "clean": run_clean,
        "transform": lambda: sum(transform(lake, radius_m).values()),
        "load": lambda: sum(
            stats.inserted + stats.modified for stats in load(lake, stores, dry_run)
        ),
    }
    results = []
    for phase in (phase for phase in PHASES if phase in phases):
        start_time = time.monotonic()
        row_count = steps[phase]()
        results.append(PhaseResult(phase, row_count, time.monotonic() - start_time))
        log.info("Phase %s: %d rows in %.1f s", *results[-1])
    return results


def layer_counts(inputs: InputTables, lake: Lake, stores: ServingStores) -> DataFrame:
    """Return row counts per layer and dataset, read back from storage."""
    match_all = lit(True)

    def count_rows(layer: str, df: DataFrame, filters: dict[str, Column]) -> DataFrame:
        count_exprs = (
            struct(lit(name).alias("dataset"), count_if(row_filter).alias("row_count"))
            for name, row_filter in filters.items()
        )
        return df.agg(array(*count_exprs).alias("lines")).select(
            lit(layer).alias("layer"), inline("lines")
        )

    tables = [("gold", "shows_enriched", lake.read_gold("shows_enriched"))]
    for dataset in DATASETS:
        tables += [
            ("bronze", dataset, all_bronze(inputs, lake, dataset)),
            ("silver", dataset, lake.read_silver(dataset)),
            ("documents", dataset, stores.documents(dataset).read()),
        ]
    label_filters = {
        node_set.label: col("label") == node_set.label for node_set in NODE_SETS
    }
    type_filters = {
        edge_set.type: col("type") == edge_set.type for edge_set in EDGE_SETS
    }
    return union_all(
        [
            *(count_rows(layer, df, {name: match_all}) for layer, name, df in tables),
            count_rows("graph_nodes", stores.nodes.read(), label_filters),
            count_rows("graph_edges", stores.edges.read(), type_filters),
        ]
    )
