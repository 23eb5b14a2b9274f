"""Full loads: overwrite the raw tables with all data in a folder, including duplicates and corrections."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, expr

from pitchflow.config import DEFAULT, Config
from pitchflow.operators.events import (
    FLATTEN_DEPTH,
    all_plays,
    to_flat_column_name,
    flatten_events,
)
from pitchflow.operators.profiles import get_distinct_keys, value_counts
from pitchflow.operators.sequences import assign_play_sequences
from pitchflow.plans import tables
from pitchflow.session import materialize, run_concurrently
from pitchflow.sources import events, sheets, tracking
from pitchflow.sources.event_schema import ENVELOPE
from pitchflow.sources.fields import iter_leaf_fields
from pitchflow.sources.folders import read_documents
from pitchflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SHEET_TABLES: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    tables.MATCHES: partial(sheets.match_info, keep=sheets.ORIGIN),
    tables.PLAYERS: sheets.match_players,
    tables.REFEREES: sheets.match_referees,
    tables.STAFF: sheets.match_staff,
}


@dataclass(frozen=True)
class LoadReport:
    """Load summary: rows written per table, additional counts, and source fields missing from the output."""

    stored_rows: dict[str, int]
    counts: dict[str, int] = field(default_factory=dict)
    lost_fields: list[str] = field(default_factory=list)

    def logged(self) -> "LoadReport":
        """Log the report and return it."""
        log.log(logging.WARNING if self.lost_fields else logging.INFO, "%s", self)
        return self


def load_tracking(folder: str, warehouse: Warehouse) -> LoadReport:
    """Overwrite the positions table from a folder of JSONL files, parsing each line once.

    Each row retains its source order so that `merges.settle_positions` can later select the latest version.
    Row counts per match and per team are written to `position_counts`. A field whose column is entirely
    null, because the feed dropped, renamed or corrupted it, is reported in `lost_fields`.
    """
    line_observation = Observation()
    non_null_observation = Observation()
    parsed = tracking.read_tracking(warehouse.spark, folder).observe(
        line_observation,
        count("*").alias("lines_read"),
        count_if(~col("readable")).alias("lines_unreadable"),
    )
    count_exprs = (
        expr(f"count({column}) AS {column}")
        for column in tracking.COLUMN_OF_FIELD.values()
    )
    positions = tracking.flatten_frames(parsed, keep=tracking.ORIGIN).observe(
        non_null_observation, *count_exprs
    )
    row_count = warehouse.replace(tables.POSITIONS, positions)
    warehouse.replace(
        tables.POSITION_COUNTS,
        value_counts(warehouse.read(tables.POSITIONS), ["match_id", "team_id"]),
    )

    non_null_counts = non_null_observation.get
    lost_fields = [
        path
        for path, column in tracking.COLUMN_OF_FIELD.items()
        if row_count and not non_null_counts[column]
    ]
    return LoadReport(
        {tables.POSITIONS: row_count}, line_observation.get, lost_fields
    ).logged()


def load_match_sheets(
    folder: str, warehouse: Warehouse, only: Sequence[str] = tuple(SHEET_TABLES)
) -> LoadReport:
    """Overwrite the match, player, referee and staff tables from a folder of XML files.

    Use `only` to load a subset of these tables. Files that fail to parse are recorded in `rejected_sheets`.
    """
    parsed = materialize(sheets.read_match_sheets(warehouse.spark, folder))
    outputs = {name: SHEET_TABLES[name](parsed) for name in only}
    outputs[tables.REJECTED_SHEETS] = sheets.checked_matches(
        parsed.filter("NOT readable")
    )
    return LoadReport(replace_tables(warehouse, outputs)).logged()


def load_events(
    folder: str, warehouse: Warehouse, config: Config = DEFAULT
) -> LoadReport:
    """Overwrite the nested event, flat event, play and play sequence tables from a folder of XML files.

    Elements that fail to parse are recorded in `rejected_events`, and truncated files in
    `cut_off_event_files`. The report includes both counts.
    """
    files = read_documents(warehouse.spark, folder)
    discovered_fields = events.discover_fields(files)
    parsed = materialize(
        events.parse_events(files, events.evolve_detail_schema(discovered_fields))
    )
    outputs = {
        tables.EVENTS: events.filter_well_formed_events(parsed),
        tables.REJECTED_EVENTS: events.validate_events(
            parsed.filter("NOT readable")
        ).drop("detail"),
        tables.CUT_OFF_EVENT_FILES: events.find_truncated_files(files),
    }
    stored_rows = replace_tables(warehouse, outputs)
    counts = {
        "events_unreadable": stored_rows.pop(tables.REJECTED_EVENTS),
        "files_cut_off": stored_rows.pop(tables.CUT_OFF_EVENT_FILES),
    }

    nested_events = warehouse.read(tables.EVENTS)
    flat_events = flatten_events(nested_events)
    plays = all_plays(nested_events)
    derived_outputs = {
        tables.FLAT_EVENTS: flat_events,
        tables.PLAYS: plays,
        tables.SEQUENCES: assign_play_sequences(plays, config),
    }
    stored_rows |= replace_tables(warehouse, derived_outputs)

    # An always-empty element is a leaf in `discovered_fields`, but its child columns cover it, so include prefixes.
    covered_paths = {
        tuple(column.split("__")[:length])
        for column in flat_events.columns
        for length in range(FLATTEN_DEPTH + 1)
    }
    envelope_paths = {(attribute.source,) for attribute in ENVELOPE}
    lost_fields = [
        ".".join(path)
        for path, _ in iter_leaf_fields(discovered_fields, FLATTEN_DEPTH)
        if path not in envelope_paths
        and tuple(to_flat_column_name(path).split("__")) not in covered_paths
    ]
    return LoadReport(stored_rows, counts, lost_fields).logged()


def store_play_sequences(
    plays: DataFrame, warehouse: Warehouse, config: Config = DEFAULT
) -> LoadReport:
    """Overwrite the play sequence table and report the number of distinct sequences written."""
    row_count = warehouse.replace(
        tables.SEQUENCES, assign_play_sequences(plays, config)
    )
    sequence_count = get_distinct_keys(
        warehouse.read(tables.SEQUENCES), ["match_id", "possession_seq"]
    ).count()
    return LoadReport(
        {tables.SEQUENCES: row_count}, {"sequences": sequence_count}
    ).logged()


def replace_tables(
    warehouse: Warehouse, outputs: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Overwrite independent tables concurrently and return their row counts."""
    row_counts = run_concurrently(
        warehouse.spark, lambda name: warehouse.replace(name, outputs[name]), outputs
    )
    return dict(zip(outputs, row_counts, strict=True))
