"""Test the batch jobs' output tables, load reports and ability to rerun after an interruption.

The malformed lines and files in this module are synthetic test data.
"""

from unittest import mock

import pytest

from pitchflow import cli
from pitchflow.operators.gold import stages_from_positions
from pitchflow.plans import loads, tables
from pitchflow.quality.columns import tracking_field_coverage
from pitchflow.sources.folders import read_documents, read_lines
from tests import builders
from tests.builders import (
    make_event,
    make_event_xml,
    make_event_file_xml,
    match,
    make_position,
    make_match_sheet_xml,
    make_short_match,
    tracking_lines,
)
from tests.support import reopen_warehouse, values


def test_tracking_load_reports_line_counts_and_is_idempotent(warehouse, tmp_path):
    lines = tracking_lines(make_short_match())
    input_dir = builders.write_folder(
        tmp_path / "in", {"m.jsonl": "\n".join([*lines, lines[0][:30], "", '{"n": 1}'])}
    )
    for target_warehouse in (warehouse, reopen_warehouse(warehouse)):
        report = loads.load_tracking(input_dir, target_warehouse)
        assert report.stored_rows == {tables.POSITIONS: 42}
        assert report.counts == {"lines_read": 10, "lines_unreadable": 2}
    counts = values(warehouse.read(tables.POSITION_COUNTS), "column_value", "n_rows")
    assert counts == [("BALL", 7), ("G", 14), ("H", 14), ("M", 42), ("referee", 7)]


def test_match_sheet_load_records_rejected_files(warehouse, tmp_path):
    input_dir = builders.write_folder(
        tmp_path / "in",
        {
            "a.xml": make_match_sheet_xml(),
            "b.xml": make_match_sheet_xml(),
            "cut.xml": make_match_sheet_xml()[:99],
        },
    )
    assert loads.load_match_sheets(input_dir, warehouse).stored_rows == {
        tables.MATCHES: 2,
        tables.PLAYERS: 0,
        tables.REFEREES: 0,
        tables.STAFF: 0,
        tables.REJECTED_SHEETS: 1,
    }
    assert values(warehouse.read(tables.REJECTED_SHEETS), "file_name") == [("cut.xml",)]


def test_event_load_preserves_new_fields_and_reports_unmapped_fields(
    warehouse, tmp_path
):
    xml_text = make_event_file_xml(
        make_event_xml(1, '<Play Team="H" Spin="top"><Pass/></Play>', 'Camera="2"'),
        make_event_xml(2, '<DrinksBreak Seconds="60"/>'),
        make_event_xml(3, "<Foul><Tag>late</Tag></Foul>"),
    )
    report = loads.load_events(
        builders.write_folder(tmp_path / "in", {"m.xml": xml_text}), warehouse
    )
    assert report.stored_rows == {
        tables.EVENTS: 3,
        tables.FLAT_EVENTS: 3,
        tables.PLAYS: 1,
        tables.SEQUENCES: 1,
    }
    assert sorted(report.lost_fields) == ["DrinksBreak._Seconds", "_Camera"]
    assert values(
        warehouse.read(tables.FLAT_EVENTS),
        "event_id",
        "event_type",
        "play__spin",
        "foul__tag",
    ) == [
        (1, "Play", "top", None),
        (2, None, None, None),
        (3, "Foul", None, '["late"]'),
    ]


def test_reports_renamed_and_malformed_tracking_fields(spark, warehouse, tmp_path):
    lines = [
        line.replace('"X"', '"PosX"').replace('"4.0"', '"n/a"')
        for line in tracking_lines(make_short_match())
    ]
    lines[0] = lines[0].replace('"frames"', '"note": {"n": 1}, "void": null, "frames"')
    input_dir = builders.write_folder(
        tmp_path / "in", {"m.jsonl": "\n".join([*lines, lines[1] * 2])}
    )
    assert loads.load_tracking(input_dir, warehouse).lost_fields == [
        "Frame.X",
        "Frame.Z",
        "Frame.A",
        "Frame.M",
    ]
    coverage_df = tracking_field_coverage(
        read_lines(spark, input_dir), warehouse.read(tables.POSITIONS)
    )
    assert values(coverage_df.filter("field_path RLIKE '^[nv]|[XYS]$'")) == [
        ("Frame.PosX", None, 42, 0, "unmapped"),
        ("Frame.S", "speed", 35, 28, "lossy"),
        ("Frame.X", "x", 0, 0, "absent"),
        ("Frame.Y", "y", 42, 42, "captured"),
        ("n", "frame_id", 42, 42, "captured"),
        ("note", None, 6, 0, "unmapped"),
        ("void", None, 0, 0, "unmapped"),
    ]


def test_event_load_reports_malformed_elements_and_loads_subsequent_events(
    warehouse, tmp_path
):
    unclosed_tag_xml = make_event_xml(2).removesuffix("</Event>")
    unclosed_quote_xml = make_event_xml(4).replace('"M"', '"M')
    xml_text = make_event_file_xml(
        make_event_xml(1),
        unclosed_tag_xml,
        make_event_xml(3, '<Play Spin="top"/>'),
        unclosed_quote_xml,
        make_event_xml(5),
    )
    report = loads.load_events(
        builders.write_folder(tmp_path / "in", {"m.xml": xml_text, "no text.xml": ""}),
        warehouse,
    )
    assert report.counts == {"events_unreadable": 2, "files_cut_off": 1}
    assert values(warehouse.read(tables.EVENTS), "event_id", "detail.Play._Spin") == [
        (1, None),
        (3, "top"),
        (5, None),
    ]
    assert values(
        warehouse.read(tables.REJECTED_EVENTS), "file_name", "element_no"
    ) == [("m.xml", 1), ("m.xml", 3)]


def test_cli_lists_and_runs_queries(spark, data_root, tmp_path, capsys):
    cli.main(["list"])
    assert "gold_possession_zones" in capsys.readouterr().out
    with mock.patch.object(cli, "build_session", return_value=spark):
        cli.main(
            [
                "query",
                "match_teams",
                str(data_root / "sf0.001"),
                "--output",
                str(tmp_path / "teams"),
            ]
        )
    assert spark.read.parquet(str(tmp_path / "teams")).count() == 6


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    file_contents = {f"{i}.xml": f"<a n='{i}'/>" for i in range(20 * parallelism)} | {
        "empty.xml": ""
    }
    documents_df = read_documents(
        session, builders.write_folder(tmp_path / "xml", file_contents)
    )
    assert documents_df.rdd.getNumPartitions() <= 5 * parallelism
    assert values(documents_df, "file_name", "xml_text") == sorted(
        file_contents.items()
    )
