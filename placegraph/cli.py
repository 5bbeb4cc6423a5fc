"""Command-line interface: `python -m placegraph` or `spark-submit placegraph/__main__.py`."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from placegraph.domain import WALKING_RADIUS_M
from placegraph.errors import PlacegraphError
from placegraph.jobs import clean, maintenance
from placegraph.jobs.graph_import import GraphStore, import_folder
from placegraph.jobs.ingest import OnFailure
from placegraph.jobs.run import PHASES, run_phases
from placegraph.plans.catalog import QUERIES
from placegraph.plans.festival import FestivalData
from placegraph.plans.streams import STREAMS
from placegraph.session import get_session
from placegraph.sources.inputs import InputTables, InputsWithLake
from placegraph.sources.lake import Lake, ServingStores

log = logging.getLogger("placegraph")

_FOLDER_OPTIONS = {
    "inputs": "folder of input tables",
    "lake": "folder of the Bronze, Silver and Gold layers",
    "output": "folder to write to",
    "exports": "folder of node and edge files, as <export date>/<file id>/<file name>",
    "store": "folder of the imported graph",
}

# Optional query parameters, mapped to their argument type and help text.
_SETTING_OPTIONS = {
    "radius_m": (float, "walking range"),
    "m_per_minute": (float, "walking speed"),
    "start": (date.fromisoformat, "first day of the festival"),
    "end": (date.fromisoformat, "last day of the festival"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.handler(get_session(), args)
    except Exception as error:
        is_expected = isinstance(error, PlacegraphError)
        log.error("%s failed: %s", args.command, error, exc_info=not is_expected)
        return 1
    return 0


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the ingest, clean, transform and load phases, or some of them."""
    results = run_phases(
        InputTables(spark, args.inputs),
        Lake(spark, args.lake),
        ServingStores(spark, args.stores or f"{args.lake}/stores"),
        args.phases,
        on_failure=args.on_failure,
        since=args.since,
        radius_m=args.radius_m,
        dry_run=args.dry_run,
        bronze_files=args.bronze_files,
    )
    for phase, row_count, seconds in results:
        print(f"{phase}: {row_count} rows in {seconds:.1f} s")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Write a query's result as Parquet to a folder that does not exist yet."""
    query = QUERIES[args.name]
    settings = {
        name: value
        for name in _SETTING_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unknown := settings.keys() - inspect.signature(query).parameters.keys():
        raise PlacegraphError(
            f"The query {args.name} has no setting {', '.join(sorted(unknown))}."
        )
    location = InputsWithLake(args.inputs, args.lake) if args.lake else args.inputs
    query(spark, location, **settings).write.parquet(args.output)


def _import_graph(spark: SparkSession, args: Namespace) -> None:
    """Import the node and edge files that have landed since the last import, of any date."""
    print(f"{import_folder(args.exports, GraphStore(spark, args.store))} new files")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start a streaming job, or resume the one that is kept in the output folder."""
    festival = FestivalData(spark, args.inputs)
    job = STREAMS[args.name](festival, args.output)
    stream_df = festival.inputs.stream(job.source, args.files_per_batch)
    job.start(stream_df, args.every).awaitTermination()


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Keep the records that cleaning drops, with their reasons, among the lake's reports."""
    clean.quarantine(InputTables(spark, args.inputs), Lake(spark, args.lake))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the Silver tables as JSON and CSV. An earlier export is never overwritten."""
    maintenance.export_silver(Lake(spark, args.lake), args.output)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the venue history and the enriched shows of past dates."""
    inputs = InputTables(spark, args.inputs)
    lake = Lake(spark, args.lake)
    maintenance.build_venue_history(inputs, lake)
    maintenance.backfill_enriched_shows(inputs, lake, args.dates)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placegraph")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in folder_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_FOLDER_OPTIONS[option]
            )
        return subparser

    run = add_command("run", _run, "inputs", "lake")
    run.add_argument(
        "--stores", help="folder of the stores (default: stores inside the lake)"
    )
    run.add_argument(
        "--phases", nargs="+", choices=PHASES, default=PHASES, help="default: all"
    )
    run.add_argument(
        "--since", type=date.fromisoformat, help="ingest runs from this UTC day on"
    )
    run.add_argument(
        "--bronze-files", help="clean from the dated JSON arrays in this folder"
    )
    run.add_argument(
        "--dry-run", action="store_true", help="leave the stores untouched"
    )
    run.add_argument(
        "--radius-m", type=float, default=WALKING_RADIUS_M, help="walking range"
    )
    run.add_argument(
        "--on-failure",
        type=OnFailure,
        choices=list(OnFailure),
        default=OnFailure.FALL_BACK,
        help="what a failed feed batch leads to (default: fall-back)",
    )

    query = add_command("query", _query, "inputs", "output")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--lake", help="also read the snapshots that were ingested into this lake"
    )
    for name, (arg_type, help_text) in _SETTING_OPTIONS.items():
        query.add_argument(f"--{name.replace('_', '-')}", type=arg_type, help=help_text)

    stream = add_command("stream", _stream, "inputs", "output")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="interval such as '1 minute' (default: catch up and stop)"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )

    add_command("import-graph", _import_graph, "exports", "store")
    add_command("quarantine", _quarantine, "inputs", "lake")
    add_command("export", _export, "lake", "output")
    backfill = add_command("backfill", _backfill, "inputs", "lake")
    backfill.add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="default: all"
    )
    return parser
