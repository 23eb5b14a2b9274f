"""Test Markov chain and PageRank results against iterative Python references."""

from collections import Counter, defaultdict

import pytest

from pitchflow.operators.equations import solve_systems
from pitchflow.queries.events import pass_network_rank, zone_threat
from pitchflow.queries.sql import sql_for
from pitchflow.reports import passing, transitions
from tests import builders
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_reference_query,
    collect_records,
    values,
)


@pytest.mark.parametrize("max_unknowns", [1_000, 1])
def test_direct_and_distributed_solvers_return_least_fixed_point(spark, max_unknowns):
    terms_df = spark.sql("""SELECT * FROM VALUES
            ('leaky', 'a', NULL, 0.5D), ('leaky', 'a', 'b', 0.1D), ('leaky', 'b', 'a', 0.01D),
            ('leaky', 'b', 'nowhere', 0.3D), ('leaky', 'trap', 'trap', 1D), ('single', 'a', NULL, 2D)
        AS terms(system, unknown, depends_on, weight)""")
    assert values(solve_systems(terms_df, "system", max_unknowns)) == [
        ("leaky", "a", pytest.approx(0.5 / 0.999, rel=1e-11)),
        ("leaky", "b", pytest.approx(0.005 / 0.999, rel=1e-11)),
        ("leaky", "trap", 0.0),
        ("single", "a", 2.0),
    ]


def test_reach_probabilities_match_value_iteration(season_stages):
    stages = {
        (row["match_id"], row["game_section"], row["stage_id"]): row
        for row in collect_records(season_stages)
    }
    visit_counts = Counter()
    transition_counts = Counter()
    for (match_id, section, stage_id), stage in stages.items():
        visit_counts[stage["team_id"], stage["possession_zone"]] += 1
        next_stage = stages.get((match_id, section, stage_id + 1))
        if next_stage and next_stage["possession_id"] == stage["possession_id"]:
            transition_counts[
                stage["team_id"],
                stage["possession_zone"],
                next_stage["possession_zone"],
            ] += 1
    probabilities = dict.fromkeys(visit_counts, 0.0)
    for _ in range(400):
        next_probabilities = defaultdict(float)
        for (team, source, target), count in transition_counts.items():
            next_probabilities[team, source] += (
                count * probabilities[team, target] / visit_counts[team, source]
            )
        probabilities = {
            key: 1.0 if key[1] == "final-third_centre" else next_probabilities[key]
            for key in visit_counts
        }

    actual = transitions.compute_zone_reach_probability(season_stages).collect()
    assert {(team, zone): count for team, zone, count, _ in actual} == visit_counts
    assert {(team, zone): value for team, zone, _, value in actual} == pytest.approx(
        probabilities, rel=1e-9, abs=0
    )


def test_centrality_matches_weighted_pagerank(spark, data_root):
    edges = collect_records(run_reference_query(data_root / "sf0.01", "pass_network"))
    nodes = {
        (edge["team"], edge[endpoint])
        for edge in edges
        for endpoint in ("player", "recipient")
    }
    dangling_nodes = nodes - {(edge["team"], edge["player"]) for edge in edges}
    team_sizes = Counter(team for team, _ in nodes)
    ranks = {node: 1 / team_sizes[node[0]] for node in nodes}
    for _ in range(300):
        dangling_mass = {
            team: sum(ranks[node] for node in dangling_nodes if node[0] == team)
            for team in team_sizes
        }
        next_ranks = {
            node: (0.15 + 0.85 * dangling_mass[node[0]]) / team_sizes[node[0]]
            for node in nodes
        }
        for edge in edges:
            next_ranks[edge["team"], edge["recipient"]] += (
                0.85 * edge["share"] * ranks[edge["team"], edge["player"]]
            )
        ranks = next_ranks

    actual = pass_network_rank(spark, str(data_root / "sf0.01")).collect()
    assert dangling_nodes
    assert {
        (row.team, row.person_id): row.centrality for row in actual
    } == pytest.approx(ranks, rel=1e-9)
    total_plays = sum(edge["n_plays"] for edge in edges)
    assert (
        sum(row.plays_made for row in actual)
        == sum(row.plays_received for row in actual)
        == total_plays
    )


def test_iterative_centrality_matches_direct_solution(spark, data_root):
    network_df = spark.createDataFrame(
        run_reference_query(data_root / "sf0.001", "pass_network")
    )
    direct_df, iterative_df = (
        passing.compute_pass_network_rank(network_df, 0.3, max_unknowns)
        for max_unknowns in (1_000, 1)
    )
    assert_same_rows(iterative_df, direct_df)


def test_empty_pass_network_returns_no_ranks(spark):
    assert passing.compute_pass_network_rank(
        passing.pass_network(builders.events(spark, []))
    ).isEmpty()


def test_zone_threat_matches_value_iteration(spark, data_root):
    with connect_duckdb(data_root / "sf0.1") as connection:
        actions = connection.sql(
            f"""WITH actions AS (
                SELECT match_id, frame_id, team, x_source_position AS x0, y_source_position AS y0,
                    x_position AS x1, y_position AS y1, evaluation, event_id
                FROM ({sql_for("framed_plays")})
                UNION ALL
                SELECT DISTINCT match_id, calculated_frame, detail.ShotAtGoal._Team, x_position, y_position,
                    x_position, y_position, if(detail.ShotAtGoal.SuccessfulShot IS NULL, 'miss', 'goal'), event_id
                FROM match_events WHERE detail.ShotAtGoal IS NOT NULL
            )
            SELECT attacking_direction, pitch_x, pitch_y, x0, y0, x1, y1, evaluation
            FROM actions JOIN match_info USING (match_id) JOIN ({sql_for("attack_directions")}) USING (match_id)
            WHERE team = team_id AND game_section = if(frame_id < 100000, 'firstHalf', 'secondHalf')
                AND frame_id < 200000 AND pitch_x + pitch_y + x0 + y0 + x1 + y1 IS NOT NULL"""
        ).fetchall()

    def get_zone_id(direction, length, width, x, y):
        x, y = (x, y) if direction == 1 else (round(length - x, 2), round(width - y, 2))
        return 3 * ((x >= 35) + (x >= 70)) + (y >= 68 / 3) + (y >= 136 / 3) + 1

    outcome_counts = Counter(
        (get_zone_id(*row[:5]), get_zone_id(*row[:3], *row[5:7]), row[7])
        for row in actions
    )
    action_counts = Counter(
        start_zone for start_zone, _, _ in outcome_counts.elements()
    )
    threat = defaultdict(float)
    for _ in range(2_000):
        next_threat = defaultdict(float)
        for (start_zone, end_zone, outcome), count in outcome_counts.items():
            outcome_value = {
                "goal": 1.0,
                "successfullyCompleted": threat[end_zone],
            }.get(outcome, 0.0)
            next_threat[start_zone] += count * outcome_value / action_counts[start_zone]
        threat = next_threat

    actual = zone_threat(spark, str(data_root / "sf0.1")).collect()
    assert {row.zone_id: row.n_actions for row in actual} == action_counts
    for zone_id, _, shots, goals, value in actual:
        assert (goals, shots - goals) == (
            outcome_counts[zone_id, zone_id, "goal"],
            outcome_counts[zone_id, zone_id, "miss"],
        )
        assert value == pytest.approx(threat[zone_id], rel=1e-9)
