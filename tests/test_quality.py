"""Tests that each data quality check detects an injected fault."""

import pytest
from pyspark.sql import DataFrame

from pitchflow.operators.directions import attack_directions
from pitchflow.quality import columns, tracking
from pitchflow.sources.schemas import MATCH_PLAYERS_SCHEMA
from tests import builders
from tests.builders import make_ball_position, make_position
from tests.support import values


@pytest.fixture
def stages(spark) -> DataFrame:
    return spark.sql(
        """SELECT 'M' AS match_id, 'firstHalf' AS game_section, *, 'other' AS opponent_id,
            stage_id AS start_frame, stage_id AS end_frame, 1 AS num_frames, 0.04D AS duration_sec,
            1 AS active_frames, 0 AS interruption_frames
        FROM VALUES (1, 1, 'H'), (2, 1, 'H'), (3, 2, 'G') AS stages(stage_id, possession_id, team_id)"""
    )


def test_ball_state_check_flags_moving_dead_balls_and_invalid_codes(spark):
    rows = [
        make_ball_position(1, status=0, distance=0.2),
        make_ball_position(2, status=0, distance=0),
    ]
    rows += [make_ball_position(3, side=3), make_ball_position(4, side=None, status=0)]
    assert values(
        tracking.check_ball_state(builders.positions(spark, rows)).drop("n_rows")
    ) == [
        (0, None, None, False, True),
        (0, 1, False, True, False),
        (0, 1, True, False, False),
        (1, 3, None, False, True),
    ]


def test_side_switch_check_flags_goalkeeper_who_does_not_change_ends(spark):
    rows = [make_position(10_000, "H1", -45), make_position(100_000, "H1", 44)]
    rows += [make_position(10_000, "G1", 48), make_position(100_000, "G1", 47)]
    matches_df = builders.matches(spark, builders.match())
    result = tracking.check_side_switch(
        attack_directions(builders.positions(spark, rows), matches_df), matches_df
    )
    assert values(result, "team_id", "first_gk_x_norm", "switched") == [
        ("G", 4.5, False),
        ("H", 7.5, True),
    ]


def test_adjacent_halves_are_flagged_even_across_bitmap_word_boundary(spark):
    rows = [make_position(frame, "H1") for frame in (99_999, 100_000, 100_000, 100_001)]
    rows += [
        make_position(127, "H1", match_id="N"),
        make_position(128, "H1", match_id="N", game_section="secondHalf"),
    ]
    assert values(tracking.check_half_boundaries(builders.positions(spark, rows))) == [
        ("M", False, True, 99_999, 100_000, 1),
        ("N", False, False, 127, 128, 1),
    ]


def test_roster_reconciliation_reports_mismatches(spark):
    position_rows = [
        make_position(1, "H1"),
        make_position(1, "H2"),
        make_position(1, "H2"),
        make_position(1, "H3"),
        make_ball_position(1, match_id="N"),
    ]
    position_rows.append(make_position(1, "H1", match_id="no sheet"))
    entries = [
        ("M", "H1", "H", True),
        ("M", "H2", "G", True),
        ("M", "H9", "H", False),
        ("N", "H1", "H", True),
        ("untracked", "H1", "H", True),
    ]
    roster_rows = [
        dict(zip(("match_id", "person_id", "team_id", "starting"), entry, strict=True))
        for entry in entries
    ]
    players_df = builders.table(spark, roster_rows * 2, MATCH_PLAYERS_SCHEMA)
    result = tracking.reconcile_roster_with_tracking(
        builders.positions(spark, position_rows), players_df
    )
    assert values(result) == [
        ("M", "H2", "wrong_team", "H", "G", 1),
        ("M", "H3", "not_on_sheet", "H", None, 1),
        ("N", "H1", "starter_not_tracked", None, "H", 0),
    ]


def test_null_audit(spark):
    df = spark.range(3).selectExpr(
        "id", "nullif(id, 0) AS some", "string(NULL) AS `no.values`"
    )
    assert values(columns.audit_nulls(df)) == [
        ("id", 0, 0.0, "clean"),
        ("no.values", 3, 100.0, "all null"),
        ("some", 1, 33.33, "has nulls"),
    ]
    assert values(columns.audit_nulls(df.limit(0), ["id"])) == [
        ("id", 0, None, "clean")
    ]
