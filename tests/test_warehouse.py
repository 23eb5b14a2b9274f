"""Tests for warehouse table storage and recovery from interrupted writes."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from pitchflow.session import get_shared_dir
from pitchflow.sources.fields import LONG, TEXT, struct_of
from pitchflow.sources.warehouse import MATCH_PARTITION_COLUMNS, TableError, Warehouse
from tests import builders
from tests.support import reopen_warehouse, stopping, list_data_files, values


def make_goals_df(spark, goals_by_match: dict[str, int]) -> DataFrame:
    rows = [
        {"match_id": match_id, "goals": count}
        for match_id, count in goals_by_match.items()
    ]
    return builders.table(spark, rows, struct_of(match_id=TEXT, goals=LONG))


def test_replace_overwrites_existing_rows_and_schema(spark, warehouse):
    warehouse.replace(
        "t", make_goals_df(spark, {"A": 1, "B": 2}), MATCH_PARTITION_COLUMNS
    )
    warehouse.rewrite("t", make_goals_df(spark, {"C": 3}))
    assert (
        warehouse.replace(
            "t",
            make_goals_df(spark, {"A": 5}).toDF("match_id", "shots"),
            MATCH_PARTITION_COLUMNS,
        )
        == 1
    )
    assert values(reopen_warehouse(warehouse).read("t"), "match_id", "shots") == [
        ("A", 5)
    ]
    assert spark.table(f"{warehouse.namespace}.t").count() == 1


def test_edge_case_match_ids_and_empty_tables_round_trip(spark, warehouse):
    goals_by_match = {"007": 1, "a/b=c": 2, "it's {odd}\\": 3, "": 4}
    warehouse.replace(
        "t", make_goals_df(spark, goals_by_match), MATCH_PARTITION_COLUMNS
    )
    warehouse.replace("none", make_goals_df(spark, {}), MATCH_PARTITION_COLUMNS)
    reopened = reopen_warehouse(warehouse)
    assert values(reopened.read("t")) == sorted(goals_by_match.items())
    assert (reopened.read("none").columns, reopened.read("none").count()) == (
        ["match_id", "goals"],
        0,
    )
    reopened.put_partitions(
        "t", make_goals_df(spark, {}), matches=make_goals_df(spark, goals_by_match)
    )
    assert warehouse.read("t").isEmpty()


def test_supports_orc_file_format(spark, warehouse):
    orc_warehouse = Warehouse(
        spark, warehouse.root, warehouse.namespace, file_format="orc"
    )
    orc_warehouse.replace("t", make_goals_df(spark, {"A": 1}))
    assert values(spark.read.orc(orc_warehouse.folder("t"))) == [("A", 1)]


def test_partition_overwrite_replaces_or_clears_only_specified_matches(
    spark, warehouse, tmp_path
):
    warehouse.replace(
        "t", make_goals_df(spark, {"A": 1, "B": 2, "C": 3}), MATCH_PARTITION_COLUMNS
    )
    untouched_files = list_data_files(warehouse, "t", "C")
    warehouse.put_partitions(
        "t",
        make_goals_df(spark, {"A": 4}),
        matches=make_goals_df(spark, {"A": 0, "B": 0, "never stored": 0}),
    )
    warehouse.rewrite(
        "t",
        warehouse.read("t")
        .filter("match_id = 'A'")
        .selectExpr("match_id", "goals * 2 AS goals"),
    )
    assert (
        values(warehouse.read("t"))
        == values(reopen_warehouse(warehouse).read("t"))
        == [("A", 8), ("C", 3)]
    )
    assert list_data_files(warehouse, "t", "C") == untouched_files
    assert not list((tmp_path / "warehouse" / "_staging").iterdir())


def test_read_matches_uses_partition_pruning_for_many_match_ids(
    spark, warehouse, capsys
):
    warehouse.replace(
        "t", make_goals_df(spark, {"7": 1, "other": 2}), MATCH_PARTITION_COLUMNS
    )
    result_df = warehouse.read_matches(
        "t", spark.range(5_000).selectExpr("string(id) AS match_id")
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "INSET" in plan.partition("PartitionFilters")[2] and "Exchange" not in plan
    assert values(result_df) == [("7", 1)]
    assert warehouse.read_matches("t", make_goals_df(spark, {})).isEmpty()


def test_recover_completes_interrupted_partition_layout_change(spark, warehouse):
    warehouse.replace("t", make_goals_df(spark, {"A": 1, "B": 2}))
    with stopping("_insert", "t", after=True):
        warehouse.rewrite(
            "t",
            warehouse.read("t").selectExpr("match_id", "-goals AS conceded"),
            layout=MATCH_PARTITION_COLUMNS,
        )
    reopened = reopen_warehouse(warehouse)
    reopened.recover("t")
    assert reopened.is_partitioned("t") and values(
        reopened.read("t"), "match_id", "conceded"
    ) == [("A", -1), ("B", -2)]


def test_read_rejects_partially_written_table(spark, warehouse):
    with stopping("_insert", "t", after=True):
        warehouse.replace("t", make_goals_df(spark, {"A": 1}))
    with pytest.raises(TableError, match="half-written"):
        reopen_warehouse(warehouse).read("t")


def test_recover_completes_rewrite_when_old_data_files_are_truncated(spark, warehouse):
    warehouse.replace(
        "t", make_goals_df(spark, {"A": 1, "B": 2}), MATCH_PARTITION_COLUMNS
    )
    with stopping("_publish", "t"):
        warehouse.rewrite("t", make_goals_df(spark, {"A": 7}), token="second")
    for file in list_data_files(warehouse, "t", "A"):
        file.write_bytes(b"")

    reopened = reopen_warehouse(warehouse)
    with pytest.raises(TableError, match="half-written"):
        reopened.read("t")
    reopened.recover("t")
    assert values(reopened.read("t")) == [("A", 7), ("B", 2)]
    assert reopened.has("t", token="second")


@pytest.mark.parametrize("remains", [b"", b'{"state": "rea'])
def test_truncated_status_file_falls_back_to_previous_status(spark, warehouse, remains):
    warehouse.replace("t", make_goals_df(spark, {"A": 1}))
    Path(warehouse.folder("_status", "t.1.json").removeprefix("file:")).write_bytes(
        remains
    )
    assert not reopen_warehouse(warehouse).has("t")


def test_replace_rejects_directories_and_tables_not_owned_by_warehouse(
    spark, warehouse, tmp_path
):
    builders.write_folder(tmp_path / "warehouse" / "notes", {"keep.txt": "mine"})
    with pytest.raises(TableError, match="not written by a warehouse"):
        warehouse.replace("notes", make_goals_df(spark, {}))

    warehouse.replace("t", make_goals_df(spark, {"A": 1}))
    with pytest.raises(TableError, match="another namespace"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.namespace).replace(
            "t", make_goals_df(spark, {})
        )
    assert values(warehouse.read("t")) == [("A", 1)]


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_partition_listing_does_not_launch_one_task_per_directory(spark, warehouse):
    sc = spark.sparkContext
    n_matches = 40 + 2 * sc.defaultParallelism
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", warehouse.namespace)
    try:
        warehouse.replace(
            "t",
            make_goals_df(spark, dict.fromkeys(map(str, range(n_matches)), 1)),
            MATCH_PARTITION_COLUMNS,
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(warehouse.namespace))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) < n_matches


def test_parquet_tables_are_compressed_with_zstd(spark, warehouse):
    warehouse.replace("t", make_goals_df(spark, {"A": 1}), MATCH_PARTITION_COLUMNS)
    assert all(
        file.name.endswith(".zstd.parquet")
        for file in list_data_files(warehouse, "t", "A")
    )
