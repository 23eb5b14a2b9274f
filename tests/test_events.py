"""Test event type detection, event flattening, play extraction and play sequences."""

import json
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, struct

from pitchflow.operators import events, ranking, sequences
from pitchflow.operators.events import to_flat_column_name
from pitchflow.quality.columns import check_field_coverage
from pitchflow.queries.events import flatten_events
from pitchflow.queries.quality import event_field_coverage
from pitchflow.reports import match_log
from pitchflow.sources.dataset import Dataset
from tests import builders
from tests.builders import make_event, play
from tests.support import collect_records, values

EVENT_TYPES_WITHOUT_COLUMNS = ("DrinksBreak", "RefereeBall")


def extract_leaf_values(node: dict | None, path: tuple = ()) -> dict[tuple, object]:
    """Return the non-null leaves of an event's children by path, traversing the data rather than the schema."""
    leaves = {}
    for name, value in (node or {}).items():
        if isinstance(value, dict) and len(path) < 3:
            leaves |= extract_leaf_values(value, (*path, name))
        elif value is not None:
            leaves[(*path, name)] = value
    return leaves


def drop_nulls(value: object) -> object:
    if isinstance(value, dict):
        return {
            key: drop_nulls(item) for key, item in value.items() if item is not None
        }
    return [drop_nulls(item) for item in value] if isinstance(value, list) else value


def test_flattening_preserves_all_values_of_known_event_types(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    nested_rows = collect_records(Dataset(spark, data_dir).events)
    flat_rows = collect_records(flatten_events(spark, data_dir))
    assert len(flat_rows) == len(nested_rows)
    flat_rows_by_id = {row["event_id"]: row for row in flat_rows}
    for event in nested_rows:
        leaves = extract_leaf_values(event["detail"])
        expected = {
            to_flat_column_name(path): value
            for path, value in leaves.items()
            if path[0] not in EVENT_TYPES_WITHOUT_COLUMNS
        }
        non_null_fields = {
            name: value
            for name, value in drop_nulls(flat_rows_by_id[event["event_id"]]).items()
            if "__" in name
        }
        decoded = non_null_fields | {
            name: json.loads(non_null_fields[name])
            for name in expected
            if isinstance(expected[name], dict | list)
        }
        assert decoded == drop_nulls(expected)


def test_coverage_counts_all_fields_and_reports_unmapped_fields(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    nested_rows = collect_records(Dataset(spark, data_dir).events)
    expected_counts = Counter(
        ".".join(path)
        for event in nested_rows
        for path in extract_leaf_values(event["detail"])
    )
    coverage = collect_records(event_field_coverage(spark, data_dir))
    assert {
        row["field_path"]: row["n_source"] for row in coverage if row["n_source"]
    } == expected_counts
    uncaptured_fields = {
        (row["field_path"], row["flat_column"], row["n_flat"])
        for row in coverage
        if not row["captured"]
    }
    assert uncaptured_fields == {
        ("DrinksBreak._Seconds", None, 0),
        ("RefereeBall", None, 0),
    }


def test_coverage_detects_missing_values(spark):
    nested_df = builders.events(
        spark, [make_event(1, Play=play("H")), make_event(2, Play=play("G"))]
    )
    nested_df = nested_df.withColumn("detail", struct("detail.Play"))
    flat_df = events.flatten_events(nested_df).replace("G", None).drop("play__player")
    assert values(check_field_coverage(nested_df, flat_df).filter("NOT captured")) == [
        ("Play._Player", None, 2, 0, False),
        ("Play._Team", "play__team", 2, 1, False),
    ]


def test_flat_column_names_split_at_every_uppercase_letter():
    assert to_flat_column_name(("ShotAtGoal", "_xG")) == "shot_at_goal__x_g"
    assert (
        to_flat_column_name(("KickOff", "Play", "Pass", "_FreeKickLayup"))
        == "kick_off__play__pass__free_kick_layup"
    )


def test_event_type_is_last_known_child_element(spark):
    rows = [
        make_event(1, Foul={}, Play={}),
        make_event(2),
        make_event(3, RefereeBall=""),
    ]
    assert values(
        events.select_event_envelope(builders.events(spark, rows)),
        "event_id",
        "event_type",
    ) == [
        (1, "Play"),
        (2, None),
        (3, "RefereeBall"),
    ]


def test_missing_event_types_and_fields_produce_typed_nulls(spark):
    full_df = builders.events(spark, [make_event(1, Play=play("H"))])
    sparse_df = full_df.withColumn(
        "detail", expr("struct(struct('H' AS _Team, '' AS Pass) AS Play)")
    )
    plays_df = events.all_plays(sparse_df)
    assert plays_df.dtypes == events.all_plays(full_df).dtypes
    assert values(plays_df, "play_context", "team", "player", "pass_direction") == [
        ("direct", "H", None, None)
    ]
    assert (
        match_log.list_shots(sparse_df).dtypes == match_log.list_shots(full_df).dtypes
    )
    assert events.flatten_events(sparse_df).columns[-3:] == [
        "event_type",
        "play__team",
        "play__pass",
    ]


def test_penalty_plays_are_extracted_only_when_requested(spark):
    events_df = builders.events(spark, [make_event(1, Penalty={"Play": play("H")})])
    assert events.all_plays(events_df).isEmpty()
    penalty_plays_df = events.extract_plays_at_path(
        events_df, ("Penalty", "Play"), "Penalty"
    )
    assert values(penalty_plays_df, "play_context", "team") == [("Penalty", "H")]


def test_play_with_null_team_does_not_split_sequence(spark):
    rows = [
        make_event(event_id, Play=play(team))
        for event_id, team in enumerate(["H", None, "H", "G"])
    ]
    sequences_df = sequences.assign_play_sequences(
        events.all_plays(builders.events(spark, [*rows, rows[-1]]))
    )
    assert values(
        sequences_df, "event_id", "prev_team", "is_change", "possession_id"
    ) == [
        (0, None, 0, "M_P0"),
        (2, "H", 0, "M_P0"),
        (3, "G", 0, "M_P1"),
        (3, "H", 1, "M_P1"),
    ]


def test_row_numbers_are_consecutive_with_many_duplicates(spark):
    df = spark.range(25_002).selectExpr(
        "'M' AS match_id", "CASE id WHEN 0 THEN 0 WHEN 1 THEN 2 ELSE 1 END AS step"
    )
    numbered_df = ranking.add_row_numbers(
        df, ["match_id"], ["step"], col("step"), "number"
    )
    ranges_df = numbered_df.groupBy("step").agg(
        F.min("number"), F.max("number"), count_distinct("number")
    )
    assert sorted(ranges_df.collect()) == [
        (0, 1, 1, 1),
        (1, 2, 25_001, 25_000),
        (2, 25_002, 25_002, 1),
    ]
