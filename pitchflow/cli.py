"""Command-line interface for running predefined queries and warehouse jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pitchflow.plans import audit, layers, loads, merges, reports
from pitchflow.queries.catalog import all_queries
from pitchflow.session import build_session
from pitchflow.sources.dataset import Dataset
from pitchflow.sources.folders import read_documents, read_lines
from pitchflow.sources.warehouse import Warehouse
from pitchflow.streaming.catalog import STREAMS, start_stream


def refresh(dataset: str, warehouse: Warehouse, run_id: str | None = None) -> None:
    """Rebuild the bronze, silver and gold layers from a dataset's positions and matches."""
    source = Dataset(warehouse.spark, dataset)
    layers.refresh_layers(source.positions, source.matches, warehouse, run_id=run_id)


def initialize(dataset: str, warehouse: Warehouse) -> None:
    """Load a dataset's positions, matches and events into the warehouse and build the layers."""
    source = Dataset(warehouse.spark, dataset)
    layers.initialize(source.positions, source.matches, warehouse)
    merges.store_events(source.events, warehouse)


def update(tracking_folder: str, sheet_folder: str, warehouse: Warehouse) -> None:
    """Merge new tracking data and match sheets into the warehouse and rebuild the affected matches."""
    lines_df = read_lines(warehouse.spark, tracking_folder)
    sheets_df = read_documents(warehouse.spark, sheet_folder)
    layers.refresh_changed_matches(lines_df, sheets_df, warehouse)


def append_events(folder: str, warehouse: Warehouse) -> None:
    """Append events from a directory, skipping those already in the warehouse."""
    merges.append_new_events(read_documents(warehouse.spark, folder), warehouse)


def repair(dataset: str, warehouse: Warehouse) -> None:
    """Fill short gaps in a dataset's tracking data and write the repaired positions."""
    layers.repair_tracking(Dataset(warehouse.spark, dataset).positions, warehouse)


def stream(
    table: str, dataset: str, warehouse: Warehouse, **options: str | int | None
) -> None:
    """Run a streaming query that updates a table as files arrive in a dataset directory."""
    start_stream(
        table, Dataset(warehouse.spark, dataset), warehouse, **options
    ).awaitTermination()


# Maps each command to its job function and the positional arguments that precede `warehouse`.
JOBS: dict[str, tuple[Callable, tuple[str, ...]]] = {
    "load-tracking": (loads.load_tracking, ("folder",)),
    "load-sheets": (loads.load_match_sheets, ("folder",)),
    "load-events": (loads.load_events, ("folder",)),
    "append-events": (append_events, ("folder",)),
    "files-to-gold": (layers.files_to_gold, ("tracking_folder", "sheet_folder")),
    "init": (initialize, ("dataset",)),
    "build": (layers.build_layers, ()),
    "update": (update, ("tracking_folder", "sheet_folder")),
    "refresh": (refresh, ("dataset",)),
    "repair": (repair, ("dataset",)),
    "report": (reports.publish_reports, ()),
    "audit": (audit.audit_layers, ()),
    "stream": (stream, ("table", "dataset")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the command. The cluster is configured externally, e.g. by `spark-submit`."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(setting.partition("=")[::2] for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pitchflow").setLevel(logging.INFO)

    if command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{_get_docstring_summary(query)}")
    elif command == "query":
        result_df = all_queries()[options["name"]](
            build_session(settings=spark_conf), options["dataset"]
        )
        if options["output"]:
            result_df.write.parquet(options["output"])
        else:
            result_df.show(options["rows"])
    else:
        warehouse = Warehouse(
            build_session(settings=spark_conf),
            options.pop("warehouse"),
            options.pop("namespace"),
        )
        JOBS[command][0](warehouse=warehouse, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pitchflow", description="Football analytics on Apache Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a dataset folder."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("dataset")
    query_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="otherwise show this many rows"
    )

    for name, (job, arguments) in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for argument in (*arguments, "warehouse"):
            job_parser.add_argument(
                argument, choices=STREAMS if argument == "table" else None
            )
        job_parser.add_argument(
            "--namespace",
            default="football",
            help="the catalog namespace of the tables",
        )
    subparsers.choices["refresh"].add_argument(
        "--run-id", help="keep the layers that this run has completed"
    )
    subparsers.choices["stream"].add_argument(
        "--interval", help="such as '10 seconds'; else stop when up to date"
    )
    subparsers.choices["stream"].add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )
    subparsers.choices["stream"].add_argument(
        "--max-delay", help="such as '7 days': ignore later rows, bound the state"
    )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
