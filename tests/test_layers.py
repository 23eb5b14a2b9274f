"""Tests for the bronze, silver and gold layers, using matches small enough to verify by hand."""

import pytest
from pyspark.sql import DataFrame

from pitchflow.operators import gold
from pitchflow.operators.directions import attack_directions
from pitchflow.operators.positions import get_frame_snapshot, filter_entities
from pitchflow.operators.silver import build_team_frame_metrics
from pitchflow.reports import players
from pitchflow.reports.ball import compute_possession_share
from tests import builders
from tests.builders import make_ball_position, match, make_position, make_short_match
from tests.support import values


def make_match_without_persons(
    match_id: str, frame_id: int | None, *person_ids: str
) -> list[dict]:
    """Build the short match without the given persons in one frame, or in all frames if `frame_id` is None."""
    rows = make_short_match(match_id)
    return [
        row
        for row in rows
        if not (row["person_id"] in person_ids and frame_id in (None, row["frame_id"]))
    ]


@pytest.fixture(scope="module")
def inputs(spark) -> tuple[DataFrame, DataFrame]:
    extra_players = [("H0", None), ("H3", -45)]
    rows = [
        *make_short_match(),
        *make_short_match("small pitch"),
        *make_short_match("no sheet"),
        *make_match_without_persons("no ball", 10_002, "BALL"),
        *make_match_without_persons("no holder", 10_002, "H1", "H2"),
        *make_match_without_persons(
            "lost frame", 10_002, "H1", "H2", "G1", "G2", "R", "BALL"
        ),
        *make_match_without_persons("no opponent", None, "G1", "G2", "H2"),
        *make_short_match("crowded"),
        *(
            make_position(frame, person_id, x, match_id="crowded")
            for frame in (10_000, 10_001)
            for person_id, x in extra_players
        ),
    ]
    default_match_ids = {row["match_id"] for row in rows} - {"small pitch", "no sheet"}
    matches_df = builders.matches(
        spark,
        match("small pitch", pitch_x=100, pitch_y=64),
        *map(match, default_match_ids),
    )
    return builders.positions(spark, rows), matches_df


def test_goalkeeper_is_inferred_from_opening_frames_with_ties_broken_by_lowest_id(
    spark,
):
    rows = [
        make_position(10_000, "H1", -30),
        make_position(10_200, "H2", 40),
        make_position(10_201, "H3", -50),
        make_position(10_000, "G2", 20),
        make_position(10_000, "G1", -20),
        make_position(10_000, "G0", None),
        make_position(100_000, "G1", None),
        make_position(200_000, "H1", -40),
    ]
    directions_df = attack_directions(
        builders.positions(spark, rows), builders.matches(spark, match())
    )
    assert values(directions_df.drop("match_id")) == [
        ("firstHalf", "G", 1, -20.0),
        ("firstHalf", "H", -1, 40.0),
        ("secondHalf", "G", -1, None),
    ]


def test_possession_share_requires_both_teams(spark):
    two_sided_rows = [
        make_ball_position(10_000),
        make_ball_position(10_001),
        make_ball_position(10_001),
        make_ball_position(10_002, side=2),
        make_ball_position(10_003, side=3),
    ]
    one_sided_rows = [
        make_ball_position(10_000, match_id="N"),
        make_ball_position(10_001, side=2, status=0, match_id="N"),
    ]
    matches_df = builders.matches(spark, match(), match("N"))
    share_df = compute_possession_share(
        builders.positions(spark, two_sided_rows + one_sided_rows), matches_df
    )
    assert values(share_df, "match_id", "home_pct", "guest_pct") == [
        ("M", 75.0, 25.0),
        ("N", None, None),
    ]


def test_frame_snapshot_filters_by_match(inputs):
    snapshot_df = get_frame_snapshot(
        inputs[0], [(10_000, 10_000), (10_005, 10_009)], match_id="M"
    )
    assert values(snapshot_df.groupBy("kind").count()) == [
        ("ball", 3),
        ("player", 12),
        ("referee", 3),
    ]


def test_unknown_entity_kind_is_rejected(inputs):
    with pytest.raises(ValueError, match="linesman"):
        filter_entities(inputs[0], "linesman")
