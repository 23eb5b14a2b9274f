"""Tests for reading the three source feeds. The malformed lines and files are synthetic."""

import json

from pitchflow.sources import events, folders
from tests import builders
from tests.builders import make_event_xml, make_event_file_xml, make_position
from tests.support import values

TEAMS_XML = """
<Teams>
  <Team TeamId="H" TeamName="Ålby &amp; Sons" Role="home" LineUp="4-4-2">
    <Players>
      <Player PersonId="H1" ShirtNumber="tba" Starting="true" Remark="a > b"/>
      <Player PersonId="H1" ShirtNumber="7" Starting="perhaps"/>
    </Players>
    <TrainerStaff><Trainer PersonId="T1" Role="headCoach"/></TrainerStaff>
  </Team>
  <Team TeamId="G" Role="guest"><Players/><TrainerStaff/></Team>
</Teams>
<Referees><Referee PersonId="R" Shortname="Ž. Test" Role="referee"/></Referees>"""


def test_lines_follow_natural_file_name_order_across_input_splits(spark, tmp_path):
    texts = [f"line {i}" for i in range(600)]
    lines_by_file = {
        "m.jsonl": texts[:500],
        "m_fix2.jsonl": texts[500:550],
        "m_fix10.jsonl": texts[550:],
    }
    folder = builders.write_folder(
        tmp_path / "lines",
        {name: "\n".join(file_lines) for name, file_lines in lines_by_file.items()},
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines_df = folders.read_lines(small_split_session, folder)
    assert [row.json_text for row in lines_df.orderBy("line_id").collect()] == texts


def test_export_preserves_document_order(spark, tmp_path):
    texts = [f"<Document>{i}</Document>" for i in range(25)]
    folder = folders.export_documents(
        builders.make_file_archive_df(spark, texts).repartition(3),
        str(tmp_path / "xml"),
    )
    assert [
        row.xml_text.strip()
        for row in folders.read_documents(spark, folder).orderBy("file_id").collect()
    ] == texts


def test_complete_events_are_parsed_from_malformed_file(spark):
    comment = "long " * 400_000
    xml_text = make_event_file_xml(
        make_event_xml(
            1,
            '<Play PlayAngle="n/a" BallPossessionPhase="4"><Pass/></Play>',
            'X-Position=""',
        ),
        f"<!-- {make_event_xml(99)} -->",
        '<Event EventId="2" Note="/>" X-Position="1.5"/>',
        make_event_xml(3, "<Play>"),
        make_event_xml(4, f'<VideoAssistantAction Comment="{comment}"/>'),
        make_event_xml(5, "<Foul/>"),
    )
    files_df = builders.make_file_archive_df(
        spark, [xml_text[: xml_text.rindex("</Event>")], None, make_event_file_xml()]
    )
    validated_df = events.validate_events(events.parse_events(files_df))
    assert values(validated_df, "element_no", "event_id", "x_position", "problem") == [
        (0, 1, None, None),
        (1, 2, 1.5, "incomplete event"),
        (2, None, None, "unreadable event"),
        (3, 4, None, None),
        (4, None, None, "unreadable event"),
    ]
    play, review = (
        row.detail
        for row in validated_df.filter("problem IS NULL").orderBy("event_id").collect()
    )
    assert (play.Play._PlayAngle, play.Play._BallPossessionPhase, play.Play.Cross) == (
        None,
        4,
        None,
    )
    assert play.Play.Pass is not None
    assert review.VideoAssistantAction._Comment == comment
    assert values(events.find_truncated_files(files_df), "file_id") == [(1,), (2,)]


def test_short_and_long_attributes_are_parsed_consistently(spark):
    raw_value, decoded_value = (
        "a]]>b\r\nc\td\n&amp;&#10;$1\\ > /",
        "a]]>b c d &\n$1\\ > /",
    )
    cases = [(quote, "é" * length) for quote in "'\"" for length in (1_000, 2_000_000)]
    children_template = '<VideoAssistantAction Comment = {0}{1}{2}{0} Decision="kept"/><Delete Reason={0}{2}{1}{0}></Delete>'
    elements = (
        make_event_xml(event_id, children_template.format(*case, raw_value))
        for event_id, case in enumerate(cases)
    )
    parsed_df = events.parse_events(
        builders.make_file_archive_df(spark, [make_event_file_xml(*elements)])
    ).select("event_id", "detail.*")
    actual = values(
        parsed_df,
        "event_id",
        "VideoAssistantAction._Comment",
        "VideoAssistantAction._Decision",
        "Delete.*",
    )
    assert actual == [
        (event_id, padding + decoded_value, "kept", decoded_value + padding)
        for event_id, (_, padding) in enumerate(cases)
    ]
