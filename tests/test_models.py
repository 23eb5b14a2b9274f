"""Tests for models and estimates: held-out accuracy, data leakage between matches, and degenerate inputs."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import mode

from pitchflow import Config
from pitchflow.functions.geometry import ZONES
from pitchflow.models import formations, outcomes, roles, similarity, styles
from pitchflow.operators.gold import POSSESSION_KEY, STAGE_KEY
from pitchflow.queries import models, tracking
from pitchflow.sources.schemas import MATCH_PLAYERS_SCHEMA
from tests import builders
from tests.builders import make_event, make_position
from tests.support import connect_duckdb, collect_records, values


def assert_beats_baseline(
    labels: pd.Series, probabilities: pd.Series, max_loss_ratio: float
) -> None:
    def log_loss(predicted) -> float:
        return -np.log(np.where(labels, predicted, 1 - predicted)).mean()

    assert probabilities.between(0, 1, inclusive="neither").all()
    assert log_loss(probabilities) <= max_loss_ratio * log_loss(labels.mean())
    assert abs(probabilities.mean() - labels.mean()) <= 0.01


def make_shot_events(match_id: str, first_id: int, goals: list[bool]) -> list[dict]:
    details = [
        {"_DistanceToGoal": i or None, "SuccessfulShot": {} if is_goal else None}
        for i, is_goal in enumerate(goals)
    ]
    return [
        make_event(first_id + i, match_id=match_id, ShotAtGoal=shot)
        for i, shot in enumerate(details)
    ]


def test_shot_model_accuracy(spark, season):
    result = models.shot_goal_model(spark, season.folder).toPandas()
    assert result.event_id.is_unique
    assert_beats_baseline(result.is_goal, result.goal_probability, 0.9)


def test_pass_model_accuracy(spark, season):
    result = models.pass_completion_model(spark, season.folder).toPandas()
    assert_beats_baseline(result.completed, result.completion_probability, 0.9)


def test_pass_ratings_weight_completions_by_difficulty(spark):
    predictions_df = spark.sql(
        """SELECT * FROM VALUES ('H', 'H1', true, 0.2D), ('H', 'H2', true, 0.5D), ('H', 'H2', false, 0.5D),
            ('H', NULL, true, 0.5D) AS plays(team, player, completed, completion_probability)"""
    )
    assert values(outcomes.player_pass_ratings(predictions_df)) == [
        ("H", "H1", 1, 1, 0.2, pytest.approx(2)),
        ("H", "H2", 2, 1, 1.0, 0),
    ]


def test_next_zone_model_accuracy(season_stages):
    result = outcomes.next_zone_model(season_stages).toPandas()
    per_stage = result.groupby(list(STAGE_KEY))
    assert set(per_stage.size()) == {10} and set(per_stage.happened.sum()) == {1}
    assert np.allclose(per_stage.probability.sum(), 1)
    observed = result[result.happened]
    frequencies = observed.outcome.map(observed.outcome.value_counts(normalize=True))
    assert np.log(observed.probability).mean() >= 0.75 * np.log(frequencies).mean()


def test_match_labels_do_not_leak_into_own_predictions(spark):
    def predict_held_out(held_out_goals: list[bool]) -> list[float]:
        rows = make_shot_events("A", 0, held_out_goals) + make_shot_events(
            "B", 10, [True, True, False, False, False]
        )
        result = outcomes.shot_goal_model(builders.events(spark, rows))
        assert result.where(
            "NOT (goal_probability > 0 AND goal_probability < 1)"
        ).isEmpty()
        return [
            probability
            for _, probability in values(
                result.where("match_id = 'A'"), "event_id", "goal_probability"
            )
        ]

    all_goals_predictions = predict_held_out([True] * 4)
    assert len(set(all_goals_predictions)) > 1
    assert all_goals_predictions == pytest.approx(predict_held_out([False] * 4))


def test_single_match_predictions_are_uniform(spark):
    predictions_df = outcomes.shot_goal_model(
        builders.events(spark, make_shot_events("A", 0, [True, False]) * 2)
    )
    assert values(predictions_df, "is_goal", "goal_probability") == [
        (False, 0.5),
        (True, 0.5),
    ]
    assert outcomes.shot_goal_model(builders.events(spark, [])).isEmpty()


def test_role_model_uses_only_labels_from_other_matches(spark):
    positions_df = builders.positions(
        spark,
        [
            make_position(1, "H1", match_id=match_id)
            for match_id in ("labelled", "unlabelled")
        ],
    )
    bronze_df = positions_df.selectExpr(
        "*", "1 AS attacking_direction", "x AS x_norm", "y AS y_norm"
    )
    roster_rows = [
        {"match_id": "labelled", "person_id": "H1", "playing_position": "GK"}
    ] * 2
    result = roles.player_role_model(
        bronze_df, builders.table(spark, roster_rows, MATCH_PLAYERS_SCHEMA)
    )
    assert values(result, "match_id", "predicted_position") == [
        ("labelled", None),
        ("unlabelled", "GK"),
    ]


def test_style_clusters_explain_most_of_the_variance(season_stages):
    result = styles.possession_style_clusters(season_stages).toPandas()
    features = result[list(styles.STYLE_FEATURES)]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(result.cluster).transform("mean")
    assert set(result.cluster) == set(range(5))
    assert (
        np.square(residuals).to_numpy().sum()
        <= 0.5 * np.square(scaled).to_numpy().sum()
    )


@pytest.mark.parametrize("stages", [0, 1])
def test_style_clusters_handle_empty_and_single_row_input(season_stages, stages):
    assert (
        styles.possession_style_clusters(season_stages.limit(stages))
        .where("cluster = 0")
        .count()
        == stages
    )


def assert_close_to_exact_neighbours(
    actual: pd.DataFrame, stages: pd.DataFrame
) -> None:
    """Assert that the reported neighbours are within tolerance of a brute-force cosine similarity search."""
    eligible_stages = stages.groupby(list(POSSESSION_KEY)).filter(
        lambda possession: len(possession) >= 3
    )
    zone_frames = eligible_stages.pivot_table(
        "num_frames", list(POSSESSION_KEY), "possession_zone", "sum", fill_value=0
    )
    unit_vectors = zone_frames.to_numpy() / np.linalg.norm(
        zone_frames, axis=1, keepdims=True
    )
    similarities = unit_vectors @ unit_vectors.T
    match_ids = zone_frames.index.get_level_values("match_id")
    neighbours_by_key = dict(
        list(actual.sort_values("place").groupby(list(POSSESSION_KEY)))
    )
    for i, key in enumerate(zone_frames.index):
        top_scores = np.sort(similarities[i, match_ids != key[0]])[::-1][:3]
        neighbours = neighbours_by_key[key]
        neighbour_indices = [
            zone_frames.index.get_loc(tuple(other_key))
            for other_key in neighbours.filter(like="other_").to_numpy()
        ]
        assert neighbours.place.tolist() == [1, 2, 3][: len(top_scores)] and len(
            set(neighbour_indices)
        ) == len(top_scores)
        assert key[0] not in set(neighbours.other_match_id)
        assert (
            np.allclose(neighbours.similarity, similarities[i, neighbour_indices])
            and neighbours.similarity.is_monotonic_decreasing
        )
        assert (neighbours.similarity >= top_scores - similarity.TOLERANCE).all()


def test_similar_possessions_on_season_data(season_stages):
    neighbours_df = similarity.similar_possessions(
        similarity.build_zone_profiles(season_stages)
    )
    assert_close_to_exact_neighbours(neighbours_df.toPandas(), season_stages.toPandas())


def test_similar_possessions_with_skewed_match_sizes(spark):
    rng = random.Random(10)
    zone_sequences = [("crowded", ZONES[:3])] * 60 + [
        ("crowded", rng.sample(ZONES, 3)) for _ in range(20)
    ]
    zone_sequences += [
        ("small", ZONES[6:]),
        ("tiny", ZONES[3:6]),
        ("too short", ZONES[:2]),
    ]
    stages = pd.DataFrame(
        [
            (match_id, "firstHalf", possession_id, zone, 5)
            for possession_id, (match_id, zones) in enumerate(zone_sequences)
            for zone in zones
        ],
        columns=[*POSSESSION_KEY, "possession_zone", "num_frames"],
    )
    profiles_df = similarity.build_zone_profiles(spark.createDataFrame(stages))
    assert_close_to_exact_neighbours(
        similarity.similar_possessions(
            profiles_df, config=Config(broadcast_bytes=0)
        ).toPandas(),
        stages,
    )


def test_formations_agree_with_match_sheets(spark, season):
    phases_df = models.formation_phases(spark, season.folder).where(
        "formation IS NOT NULL"
    )
    lineups_df = (
        season.players.groupBy("match_id", "team_id")
        .agg(mode("line_up").alias("line_up"))
        .dropna()
    )
    seconds = Counter()
    for phase in collect_records(phases_df.join(lineups_df, ["match_id", "team_id"])):
        seconds[phase["formation"] == phase["line_up"]] += phase["duration_sec"]
    assert seconds[True] >= 0.9 * (seconds[True] + seconds[False])


def make_formation_positions(frame_id: int, line_sizes: list[int]) -> list[dict]:
    coordinates = [
        (20 - 15 * depth, 13 * (slot - (size - 1) / 2))
        for depth, size in enumerate(line_sizes)
        for slot in range(size)
    ]
    return [
        make_position(frame_id, f"H{i}", x, y)
        for i, (x, y) in enumerate([(48, 0), *coordinates])
    ]


def test_nonstandard_formations_are_detected_despite_duplicates_and_substitutions(
    spark,
):
    formation_names = ["3-4-2-1", "4-1-4-1", "4-3-1-2", "4-4-1"]
    rows = []
    for name in formation_names:
        formation_rows = [
            row
            for frame in range(10_000, 10_010)
            for row in make_formation_positions(frame, [*map(int, name.split("-"))])
        ]
        for row in formation_rows:
            if row["person_id"] == "H5" and row["frame_id"] > 10_003:
                row["person_id"] = "H55"
        spurious_rows = [
            *[make_position(10_000, "H99", -40)] * 30,
            *(make_position(10_000 + offset, "H00", 47.9) for offset in range(10)),
        ]
        rows += [{**row, "match_id": name} for row in [*formation_rows, *spurious_rows]]
    assert not set(formation_names) & set(formations.STANDARD_FORMATIONS)
    phases_df = formations.formation_phases(
        builders.positions(spark, rows),
        builders.matches(spark, *map(builders.match, formation_names)),
    )
    assert values(phases_df, "match_id", "formation", "lines") == [
        (name, name, name) for name in formation_names
    ]


def test_noisy_half_with_one_formation_change_has_two_phases(spark):
    rng = np.random.default_rng(0)
    snapshots = [
        make_formation_positions(frame, [4, 4, 2] if frame < 40_000 else [3, 4, 2, 1])
        for frame in range(10_000, 77_500, 50)
    ]
    rows = [
        {**row, "x": row["x"] + rng.normal(scale=5)}
        for snapshot in snapshots
        for row in snapshot
    ]
    phases_df = formations.formation_phases(
        builders.positions(spark, rows), builders.matches(spark, builders.match())
    )
    assert values(phases_df, "phase_id", "formation", "start_frame") == [
        (1, "4-4-2", 10_000),
        (2, "3-4-2-1", pytest.approx(40_000, abs=750)),
    ]


def test_formation_change_starts_new_phase(spark):
    frames = range(10_000, 11_000, 10)
    rows = [
        row
        for frame in frames
        for row in make_formation_positions(
            frame, [4, 4, 2] if frame < 10_500 else [3, 5, 2]
        )
    ]
    rows += [make_position(frame, "G1", None) for frame in frames]
    phases_df = formations.formation_phases(
        builders.positions(spark, rows), builders.matches(spark, builders.match())
    )
    assert values(
        phases_df, "team_id", "phase_id", "formation", "start_frame", "end_frame"
    ) == [
        ("G", 1, None, 10_000, 10_990),
        ("H", 1, "4-4-2", 10_000, 10_490),
        ("H", 2, "3-5-2", 10_500, 10_990),
    ]


def test_speed_quantiles_are_within_rank_error(spark, season):
    speeds = pd.read_parquet(
        season.path("raw_positions"), columns=["team_id", "speed"]
    ).dropna()
    sorted_speeds = {
        team: np.sort(team_speeds)
        for team, team_speeds in speeds.groupby("team_id").speed
    }
    estimates = tracking.approx_speed_quantiles(spark, season.folder).collect()
    assert {row.team_id: row.n_values for row in estimates} == {
        team: len(team_speeds) for team, team_speeds in sorted_speeds.items()
    }
    for team, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = math.floor((probability - 0.001) * count) - 1
            upper_rank = math.ceil((probability + 0.001) * count)
            assert estimate in sorted_speeds[team][lower_rank:upper_rank]


def test_approx_distinct_counts_are_close_to_exact_counts(spark, season):
    with connect_duckdb(season.folder) as connection:
        exact_counts = connection.sql(
            """SELECT team_id, count(*), count(DISTINCT match_id), count(DISTINCT person_id),
                count(DISTINCT (match_id, frame_id))
            FROM raw_positions GROUP BY ROLLUP (team_id) ORDER BY team_id NULLS FIRST"""
        ).fetchall()
    assert values(tracking.approx_tracking_profile(spark, season.folder)) == [
        (
            "team" if team else "all",
            team,
            row_count,
            *(pytest.approx(count, rel=0.03) for count in distinct_counts),
        )
        for team, row_count, *distinct_counts in exact_counts
    ]
