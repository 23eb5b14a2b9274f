"""Tests for the physical plan properties that keep the operators fast on large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from pitchflow import Config
from pitchflow.operators import blocks, directions, gold, repair
from pitchflow.operators.silver import build_team_frame_metrics
from pitchflow.plans import tables
from pitchflow.queries.catalog import all_queries
from pitchflow.queries.common import get_silver
from pitchflow.reports.players import entity_traces
from pitchflow.session import get_fixed_partition_count
from pitchflow.sources.dataset import Dataset
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def data(spark, data_root) -> Dataset:
    """Return a dataset whose session has automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return Dataset(session, str(data_root / "sf0.001"))


@pytest.fixture
def explain(capsys, data):
    def get_physical_plan(query: DataFrame | str) -> str:
        (
            all_queries()[query](data.spark, data.folder)
            if isinstance(query, str)
            else query
        ).explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        "entity_traces",
        "rolling_momentum",
        "events_at_frames",
        "plays_per_stage",
        "team_shooting",
    ],
)
def test_plan_has_no_python_udfs_nested_loop_joins_or_single_partition(explain, query):
    assert not re.search(
        "Python|InPandas|Cartesian|NestedLoop|SinglePartition", explain(query)
    )


def test_attack_directions_push_down_opening_frame_filter(explain, data):
    plan = explain(directions.attack_directions(data.positions, data.matches))
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(frame_id,10200\)", plan)
    assert "speed" not in plan


def test_stages_use_one_full_scan_of_positions(explain, data):
    for build_stages in (gold.stages_from_positions, gold.ball_stages):
        scans = re.findall(
            "FileScan.*raw_positions.*",
            explain(build_stages(data.positions, data.matches)),
        )
        assert (
            sum(
                not re.search(r"\(frame_id,10200\)|[ \[]EqualTo\(team_id,BALL\)", scan)
                for scan in scans
            )
            == 1
        )


def test_rank_by_ball_distance_uses_one_shuffle(explain):
    assert explain("nearest_to_ball").count("Exchange") == 1


def test_event_reports_prune_unused_nested_fields(explain):
    read_schema = re.search("ReadSchema: (.*)", explain("pass_network")).group(1)
    assert (
        "_Recipient" in read_schema
        and "ShotAtGoal" not in read_schema
        and "_PlayAngle" not in read_schema
    )


@pytest.mark.parametrize("query", ["list_passes", "play_sequence_summary"])
def test_plays_are_not_broadcast_even_below_broadcast_threshold(
    spark, explain, data, query
):
    broadcast_session = spark.newSession()
    broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
    assert "Broadcast" not in explain(
        all_queries()[query](broadcast_session, data.folder)
    )


def get_block_shuffle_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each shuffle keyed by match and block."""
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(match_id, _block, (\d+)\)", plan
        )
    ]


def test_nesting_positions_reuses_block_shuffle(explain):
    plan = explain("bronze_null_audit")
    assert (
        len(get_block_shuffle_partition_counts(plan)) == 1
        and "hashpartitioning(frame_id" not in plan
    )


def test_silver_from_positions_does_not_shuffle_bronze(explain, data):
    assert len(get_block_shuffle_partition_counts(explain(get_silver(data)))) == 1


def test_trace_numbering_is_independent_of_block_size(explain, data):
    assert "hashpartitioning(word" not in explain("entity_traces")
    assert_same_rows(
        entity_traces(data.positions, Config(block_frames=23)),
        entity_traces(data.positions),
    )


def test_gap_interpolation_uses_one_shuffle(explain, data):
    assert explain(repair.interpolate_gaps(data.positions)).count("Exchange") == 1


def test_player_workload_has_no_map_side_aggregation_before_block_shuffle(explain):
    _, shuffle, before_shuffle = explain("player_workload").partition(
        "hashpartitioning(match_id, _block"
    )
    assert shuffle and "Aggregate" not in before_shuffle.partition("FileScan")[0]


def test_many_small_matches_use_fixed_partition_count_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(blocks, "is_local", lambda _: False)
    clustered_df = blocks.cluster_by_match(
        spark.range(1_000).selectExpr("string(id) AS match_id")
    )
    assert clustered_df.rdd.getNumPartitions() == get_fixed_partition_count(spark)
