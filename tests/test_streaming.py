"""Tests that compare streams with reference SQL, given out-of-order and duplicate rows and a mid-batch failure."""

import os
import random
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import Future
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from pitchflow import Config
from pitchflow.operators.gold import stages_from_positions, unpack_metrics
from pitchflow.operators.states import frame_states
from pitchflow.sources import schemas
from pitchflow.sources.dataset import Dataset
from pitchflow.sources.event_schema import EVENTS
from pitchflow.sources.warehouse import Warehouse
from pitchflow.streaming import events, runner, tracking
from pitchflow.streaming.catalog import start_stream
from tests import builders
from tests.builders import make_ball_position
from tests.support import (
    assert_same_rows,
    run_in_background,
    reopen_warehouse,
    run_job,
    stopping,
    list_data_files,
    values,
)

SCHEMAS = {
    "raw_positions": schemas.POSITIONS_SCHEMA,
    "match_events": EVENTS,
    "tracking_lines": schemas.LINE_ARCHIVE_SCHEMA,
}

# Maps each reference SQL query to the live table whose final contents must match its result.
LIVE_TABLE_BY_QUERY = {
    "stream_possession_zones": tracking.LIVE_STAGES,
    "stream_event_ball_join": events.LIVE_EVENT_BALL,
    "stream_load_tracking": tracking.LIVE_POSITIONS,
    "stream_play_sequences": events.LIVE_SEQUENCES,
    "stream_live_spells": tracking.LIVE_SPELLS,
    "stream_possession_windows": tracking.LIVE_WINDOWS,
    "stream_load_plays": events.LIVE_PLAYS,
}


class FailingWarehouse(Warehouse):
    """Warehouse that raises after writing the second batch to `doomed_table`, before the checkpoint is committed."""

    doomed_table = ""

    def _insert(self, name, *args, **kwargs):
        super()._insert(name, *args, **kwargs)
        if name == self.doomed_table and self.has(name):
            raise InterruptedError("stopped by the test")


@pytest.fixture(scope="module")
def folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write each table in full and as three files under `feeds`, and return the root directory."""
    folder = tmp_path_factory.mktemp("streams")
    match_ids = ["M", "N", "no sheet"]
    versions = [
        builders.tracking_lines(builders.make_dirty_positions(seed, ["M", "N"]))
        for seed in (7, 8)
    ]
    lines = builders.make_line_archive_rows([*versions[0], *versions[1], None, "{"])
    random.Random(9).shuffle(lines)
    rows_by_table = {
        "raw_positions": builders.make_dirty_positions(5, match_ids),
        "match_events": builders.make_dirty_events(6, match_ids),
        "tracking_lines": lines,
    }
    match_rows = [builders.match(), builders.match("N")]
    for dataset_dir in (folder, folder / "feeds"):
        builders.write_table(
            dataset_dir / "match_info.parquet", match_rows, schemas.MATCH_INFO_SCHEMA
        )
    for table, rows in rows_by_table.items():
        builders.write_table(folder / f"{table}.parquet", rows, SCHEMAS[table])
        for part in range(3):
            builders.write_table(
                folder / "feeds" / f"{table}.parquet" / str(part),
                rows[part::3],
                SCHEMAS[table],
            )
    return folder


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, folder: Path
) -> Iterator[dict[str, Future]]:
    def fail_and_restart(name: str):
        table = LIVE_TABLE_BY_QUERY[name]
        feeds = Dataset(spark, str(folder / "feeds"))
        failing_warehouse = FailingWarehouse(
            spark, str(folder / name), f"test_{uuid.uuid4().hex}"
        )
        failing_warehouse.doomed_table = table
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start_stream(
                table, feeds, failing_warehouse, max_files=1
            ).awaitTermination()

        warehouse = reopen_warehouse(failing_warehouse)
        start_stream(table, feeds, warehouse, max_files=1).awaitTermination()
        df = warehouse.read(table).drop(runner.SEGMENT_COLUMN, "frame_block")
        return (unpack_metrics(df) if table == tracking.LIVE_STAGES else df).toArrow()

    yield from run_in_background(request, fail_and_restart)


def test_late_frame_merges_two_spells(warehouse, tmp_path):
    def ingest_batch(name: str, *rows: dict) -> list[tuple]:
        builders.write_table(
            tmp_path / "raw_positions.parquet" / name,
            list(rows),
            schemas.POSITIONS_SCHEMA,
        )
        run_job(warehouse, "stream", tracking.LIVE_SPELLS, str(tmp_path))
        return values(warehouse.read(tracking.LIVE_SPELLS), "n_frames", "guest_frames")

    exactly_300_ms_later = make_ball_position(
        10_008, timestamp=builders.frame_timestamp(10_007.5)
    )
    assert ingest_batch("early", make_ball_position(10_000), exactly_300_ms_later) == [
        (1, 0),
        (1, 0),
    ]
    assert ingest_batch(
        "late", make_ball_position(10_004, side=2), make_ball_position(10_000)
    ) == [(3, 1)]


def test_tracking_line_batch_rewrites_only_affected_blocks(warehouse, tmp_path):
    def ingest_batch(first_id: int, *rows: dict) -> None:
        lines = builders.make_line_archive_rows(
            [*builders.tracking_lines(list(rows)), "{"], first_id
        )
        builders.write_table(
            tmp_path / "tracking_lines.parquet" / str(first_id),
            lines,
            schemas.LINE_ARCHIVE_SCHEMA,
        )
        run_job(warehouse, "stream", tracking.LIVE_POSITIONS, str(tmp_path))

    ingest_batch(10, make_ball_position(10_000, 1), make_ball_position(100_000, 1))
    first_half_files = list_data_files(
        warehouse, tracking.LIVE_POSITIONS, "M/frame_block=1"
    )
    ingest_batch(
        1,
        make_ball_position(100_000, 2),
        make_ball_position(100_001, 2),
        make_ball_position(10_000, 2, match_id="N"),
    )

    assert values(
        warehouse.read(tracking.LIVE_POSITIONS), "match_id", "frame_id", "x"
    ) == [
        ("M", 10_000, 1),
        ("M", 100_000, 1),
        ("M", 100_001, 2),
        ("N", 10_000, 2),
    ]
    assert (
        list_data_files(warehouse, tracking.LIVE_POSITIONS, "M/frame_block=1")
        == first_half_files
    )
    assert values(
        warehouse.read(tracking.LIVE_REJECTS), "line_id", "unreadable_text"
    ) == [(4, "{"), (12, "{")]


def test_watermark_bounds_state_size(spark, warehouse, tmp_path):
    daily_frames = [10_000 + day * 25 * 86_400 for day in range(5)]
    position_rows = [
        make_ball_position(frame + offset)
        for frame in daily_frames
        for offset in range(10)
    ]
    builders.write_table(
        tmp_path / "raw_positions.parquet" / "all",
        position_rows,
        schemas.POSITIONS_SCHEMA,
    )
    builders.write_table(
        tmp_path / "match_events.parquet" / "all",
        [builders.make_event(frame, frame) for frame in daily_frames],
        EVENTS,
    )
    query = start_stream(
        events.LIVE_EVENT_BALL,
        Dataset(spark, str(tmp_path)),
        warehouse,
        max_delay="1 hour",
    )
    query.awaitTermination()

    assert values(warehouse.read(events.LIVE_EVENT_BALL), "n_frames") == [(10,)] * 5
    assert all(
        "/segment=" in file
        for file in warehouse.read(events.LIVE_EVENT_BALL).inputFiles()
    )
    last_day_state_sizes = [1, 10, 12]
    assert (
        sorted(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == last_day_state_sizes
    )


@pytest.mark.parametrize(("max_rows", "batches"), [(1_000, 3), (15, 7)])
def test_replay_delivers_every_row_in_batches_of_bounded_size(
    spark, tmp_path, max_rows, batches
):
    stream_df = runner.replay_as_stream(
        spark.range(100), str(tmp_path / "feed"), batches=3, max_rows=max_rows
    )
    writer = stream_df.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "progress"))
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (len(batch_sizes), sum(batch_sizes)) == (batches, 100) and max(
        batch_sizes
    ) <= max_rows


def test_append_batch_is_idempotent_and_compacts_small_batches(spark, warehouse):
    for batch_id in (0, 1, 1, 2, 3):
        runner.append_batch(
            warehouse,
            "t",
            spark.range(4 * batch_id, 4 * batch_id + 4),
            batch_id,
            segment_rows=10,
        )
    assert values(warehouse.read("t")) == [
        (row_id, row_id // 12) for row_id in range(16)
    ]
    assert len(warehouse.read("t").inputFiles()) == 2


def test_rows_reprocessed_per_position_batch_stay_bounded(
    spark, warehouse, tmp_path, monkeypatch
):
    config = Config(block_frames=10, opening_span=2)
    frames_read = []
    frames = range(10_000, 10_100)
    rows = [
        make_ball_position(frame, frame % 13 * 7 - 45, side=1 + frame // 17 % 2)
        for frame in frames
    ]
    rows += [
        builders.make_position(frame, *goalkeeper)
        for frame in frames
        for goalkeeper in (("H1", -45), ("G1", 45))
    ]
    for batch_id in range(20):
        file = tmp_path / "raw_positions.parquet" / str(batch_id)
        builders.write_table(
            file,
            [row for row in rows if row["frame_id"] // 5 == 2_000 + batch_id],
            schemas.POSITIONS_SCHEMA,
        )
        os.utime(file, (time.time() - 100 + batch_id,) * 2)

    def frame_states_spy(history_df, *args, **kwargs):
        frames_read.append(history_df.count() // 3)
        return frame_states(history_df, *args, **kwargs)

    monkeypatch.setattr(tracking, "frame_states", frame_states_spy)
    stream_df = Dataset(spark, str(tmp_path)).stream("raw_positions", 1)
    matches_df = builders.matches(spark, builders.match())
    tracking.possession_zones(
        stream_df, matches_df, warehouse, config=config
    ).awaitTermination()
    assert frames_read == [5, 11, *[6, 12] * 9]
    expected_df = stages_from_positions(
        builders.positions(spark, rows), matches_df, config
    )
    assert_same_rows(unpack_metrics(warehouse.read(tracking.LIVE_STAGES)), expected_df)
    assert (
        len(
            list_data_files(
                warehouse, f"{tracking.LIVE_STAGES}_input", "M/log_block=1005"
            )
        )
        == 1
    )


def test_late_opening_frames_flip_attack_direction_for_entire_half(
    spark, warehouse, tmp_path
):
    def ingest_batch(name: str, *rows: dict) -> list[tuple]:
        builders.write_table(
            tmp_path / "raw_positions.parquet" / name,
            list(rows),
            schemas.POSITIONS_SCHEMA,
        )
        run_job(warehouse, "stream", tracking.LIVE_STAGES, str(tmp_path))
        return values(
            warehouse.read(tracking.LIVE_STAGES),
            "start_frame",
            "team_metrics.possession_zone",
        )

    builders.write_table(
        tmp_path / "match_info.parquet", [builders.match()], schemas.MATCH_INFO_SCHEMA
    )
    mid_half_rows = [
        row
        for frame in (29_999, 30_000)
        for row in (
            make_ball_position(frame, 30),
            builders.make_position(frame, "H1", -45),
        )
    ]
    assert ingest_batch("later", *mid_half_rows) == [(30_000, "first-third_centre")]
    assert ingest_batch("opening", builders.make_position(10_000, "H1", -45)) == [
        (30_000, "final-third_centre")
    ]


def test_local_replay_limits_state_partitions_without_modifying_source_session(
    spark, tmp_path
):
    source_session = spark.newSession()
    source_session.conf.set("spark.sql.shuffle.partitions", "5000")
    source_session.conf.set("spark.sql.session.timeZone", "Europe/Lisbon")
    replay_conf = runner.replay_as_stream(
        source_session.range(10), str(tmp_path / "feed")
    ).sparkSession.conf
    assert (
        int(replay_conf.get("spark.sql.shuffle.partitions"))
        == spark.sparkContext.defaultParallelism
    )
    assert replay_conf.get("spark.sql.session.timeZone") == "Europe/Lisbon"
    assert source_session.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_replay_writes_more_files_for_larger_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "_FILE_BYTES", 10_000)
    runner.replay_as_stream(
        spark.range(300).selectExpr("id", "repeat('x', 1000) AS line"),
        str(tmp_path / "feed"),
    )
    assert len(list((tmp_path / "feed").glob("*.parquet"))) >= 30


@pytest.mark.parametrize(
    ("n_files", "max_rows", "copied"),
    [(6, 1_000, False), (6, 25, False), (1, 1_000, True)],
)
def test_multi_file_table_is_streamed_in_place(
    spark, tmp_path, n_files, max_rows, copied
):
    source_path = str(tmp_path / "table")
    feed_dir = tmp_path / "feed"
    spark.range(120, numPartitions=n_files).write.parquet(source_path)
    stream_df = runner.replay_files(
        spark.read.parquet(source_path), source_path, str(feed_dir), max_rows=max_rows
    )
    writer = stream_df.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "progress"))
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (
        (sum(batch_sizes), feed_dir.exists()) == (120, copied)
        and len(batch_sizes) >= 3
        and max(batch_sizes) <= max_rows
    )


def test_summary_file_count_stays_bounded_for_many_matches(spark, warehouse):
    for batch_id, matches_df in enumerate([spark.range(200), spark.range(195, 205)]):
        batch_df = matches_df.selectExpr("string(id) AS match_id", "id")
        runner.merge_summaries(
            warehouse,
            "t",
            batch_df,
            batch_id,
            lambda existing_df, new_df: existing_df.union(new_df).distinct(),
        )
    assert values(warehouse.read("t"), "id") == [(row_id,) for row_id in range(205)]
    assert len(warehouse.read("t").inputFiles()) <= runner.SUMMARY_SEGMENTS


def test_simultaneous_matches_share_play_log_partitions(
    spark, warehouse, data_root, tmp_path
):
    events_df = Dataset(spark, str(data_root / "sf0.001")).events
    simultaneous_events_df = events_df.selectExpr(
        "* EXCEPT (match_id)",
        "explode(array(match_id, match_id || '-twin')) AS match_id",
    )
    events.play_sequences(
        runner.replay_as_stream(
            simultaneous_events_df, str(tmp_path / "feed"), batches=1
        ),
        warehouse,
    ).awaitTermination()
    log_df = warehouse.read(f"{events.LIVE_SEQUENCES}_input")
    partition_dirs = {file.rpartition("/")[0] for file in log_df.inputFiles()}
    assert (
        len(partition_dirs) == log_df.select(runner.LOG_BLOCK_COLUMN).distinct().count()
    )


def test_multi_match_batches_share_files_and_interleave_with_small_batches(
    spark, warehouse, tmp_path
):
    all_match_ids = [f"M{i}" for i in range(40)]
    rows_by_batch = {}
    matches_df = builders.matches(spark, *map(builders.match, all_match_ids))

    def ingest_batch(name: str, rows: list[dict]) -> None:
        if name not in rows_by_batch:
            builders.write_table(
                tmp_path / "raw_positions.parquet" / name,
                rows,
                schemas.POSITIONS_SCHEMA,
            )
        rows_by_batch[name] = rows
        stream_df = Dataset(spark, str(tmp_path)).stream("raw_positions")
        tracking.possession_zones(
            stream_df, matches_df, reopen_warehouse(warehouse)
        ).awaitTermination()

    def make_position_rows(match_ids: list[str], *frames: int) -> list[dict]:
        frame_keys = [(frame, match_id) for frame in frames for match_id in match_ids]
        goalkeeper_rows = [
            builders.make_position(frame, "H1", -45, match_id=match_id)
            for frame, match_id in frame_keys
        ]
        return goalkeeper_rows + [
            make_ball_position(frame, 30, match_id=match_id)
            for frame, match_id in frame_keys
        ]

    ingest_batch("later", make_position_rows(all_match_ids, 29_999, 30_000))
    unaffected_files = list_data_files(warehouse, tracking.LIVE_STAGES, "M0")
    with stopping("_insert", tracking.LIVE_STAGES, after=True):
        ingest_batch("openings", make_position_rows(all_match_ids[2:], 10_000, 10_001))
    ingest_batch("one match", make_position_rows(["M1"], 10_000, 29_998))

    expected_df = stages_from_positions(
        builders.positions(spark, sum(rows_by_batch.values(), [])), matches_df
    )
    assert_same_rows(unpack_metrics(warehouse.read(tracking.LIVE_STAGES)), expected_df)
    assert list_data_files(warehouse, tracking.LIVE_STAGES, "M0") == unaffected_files
    files = (tmp_path / "warehouse").rglob("*.parquet")
    assert sum(tracking.LIVE_STAGES not in file.parts for file in files) < len(
        all_match_ids
    )
