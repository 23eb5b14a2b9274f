"""Builders for small test inputs. All matches, people and files are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchflow.sources import schemas
from pitchflow.sources.event_schema import EVENTS

KICKOFF = datetime(2024, 1, 1, 15, 30, tzinfo=UTC)


def frame_timestamp(frame: float) -> datetime:
    return KICKOFF + timedelta(milliseconds=40 * (frame - 10_000))


def make_position(
    frame: int, person: str, x: float | None = 0, y: float | None = 0, **more: object
) -> dict:
    """Build a position row for match M. The first letter of a person's id is their team; R is a referee."""
    team = {"BALL": "BALL", "R": "referee"}.get(person, person[0])
    section = (
        "firstHalf"
        if frame < 100_000
        else "secondHalf" if frame < 200_000 else "firstHalfExtra"
    )
    ids = {
        "frame_id": frame,
        "match_id": "M",
        "game_section": section,
        "team_id": team,
        "person_id": person,
    }
    return {**ids, "timestamp": frame_timestamp(frame), "x": x, "y": y, **more}


def make_ball_position(
    frame: int,
    x: float | None = 0,
    y: float | None = 0,
    side: int | None = 1,
    status: int | None = 1,
    **more,
):
    return make_position(
        frame, "BALL", x, y, ball_possession=side, ball_status=status, **more
    )


def match(match_id: str = "M", **more: object) -> dict:
    return {
        "match_id": match_id,
        "home_team_id": "H",
        "guest_team_id": "G",
        "pitch_x": 105,
        "pitch_y": 68,
        **more,
    }


def make_event(
    event_id: int,
    frame: float = 10_000,
    match_id: str = "M",
    at: dict | None = None,
    **children,
) -> dict:
    envelope = {
        "event_id": event_id,
        "match_id": match_id,
        "event_time": frame_timestamp(frame),
    }
    return {
        **envelope,
        "calculated_frame": int(frame),
        **(at or {}),
        "detail": children or None,
    }


def play(
    team: str | None,
    player: str = "H1",
    recipient: str = "H2",
    completed: bool = True,
    **more,
) -> dict:
    evaluation = "successfullyCompleted" if completed else "unsuccessful"
    return {
        "_Team": team,
        "_Player": player,
        "_Recipient": recipient,
        "_Evaluation": evaluation,
        **more,
    }


def make_short_match(match_id: str = "M") -> list[dict]:
    """Build seven frames in which the home team advances, loses possession on a dead ball and regains it."""
    people = [
        ("H1", -45, 0, 1.0, 0.04),
        ("H2", -10.5, 5, 3.0, 0.12),
        ("G1", 48, 0, 2.0, 0.0),
        ("G2", 21, -5, 4.0, 0.16),
        ("R", 10, 10, 1.0, 0.04),
    ]
    ball_states = [
        (15, 0, 1, 1),
        (17, 0, 1, 1),
        (17.5, 0, 1, 1),
        (20, 0, 1, 1),
        (20, 0, 2, 0),
        (20, 15, 2, 1),
        (20, 15, 1, 1),
    ]
    rows = []
    for frame, state in enumerate(ball_states, start=10_000):
        rows.append(make_ball_position(frame, *state))
        rows += [
            make_position(frame, person, x, y, speed=speed, distance=distance)
            for person, x, y, speed, distance in people
        ]
    return [{**row, "match_id": match_id} for row in rows]


def make_dirty_positions(seed: int, match_ids: list[str]) -> list[dict]:
    """Generate shuffled positions with frequent gaps, duplicates, nulls and ties, and no frame gap between halves."""
    rng = random.Random(seed)
    frame_ranges = [
        (10_000, 10_045),
        (10_120, 10_140),
        (10_195, 10_206),
        (99_995, 100_040),
        (200_000, 200_008),
    ]
    frames = [
        frame
        for start, stop in [*frame_ranges, (32_760, 32_775)]
        for frame in range(start, stop)
    ]
    base_x_by_person = {
        "H1": -40,
        "H2": -39,
        "H3": -10,
        "H4": 5,
        "G1": 40,
        "G2": 39,
        "G3": 0,
        "G4": -5,
        "R": 0,
    }

    def maybe_null(value: float) -> float | None:
        return None if rng.random() < 0.07 else value

    rows = []
    for match_id in match_ids:
        side, status, x, y = 1, 1, 0.0, 0.0
        for frame in frames:
            side = rng.choice([1, 2, 1, 2, 0, None]) if rng.random() < 0.15 else side
            status = rng.choice([1, 1, 0, None]) if rng.random() < 0.15 else status
            if rng.random() < 0.3:
                x = rng.choice([17.5, -17.5, 60, round(rng.uniform(-55, 55), 2)])
                y = rng.randint(-3600, 3600) / 100
            direction = -1 if frame >= 100_000 else 1
            frame_rows = [
                make_ball_position(frame, maybe_null(x), maybe_null(y), side, status)
            ] + [
                make_position(
                    frame,
                    person,
                    maybe_null(direction * base_x + rng.randint(-1, 1)),
                    maybe_null(rng.randint(-30, 30)),
                )
                for person, base_x in base_x_by_person.items()
            ]
            missing_teams = rng.choice(
                [
                    (),
                    (),
                    (),
                    (),
                    (),
                    (),
                    (),
                    (),
                    (),
                    ("H",),
                    ("G",),
                    ("H", "G", "BALL", "referee"),
                ]
            )
            for row in frame_rows:
                if row["team_id"] not in missing_teams and rng.random() > 0.08:
                    row |= {
                        "match_id": match_id,
                        "speed": maybe_null(rng.randint(400, 1300) / 100),
                    }
                    row["distance"] = maybe_null(rng.choice([0, 0.11, 0.3]))
                    rows += [row] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def make_dirty_events(seed: int, match_ids: list[str]) -> list[dict]:
    """Generate shuffled events with duplicates, tied timestamps, multiple or missing children, and null attributes."""
    rng = random.Random(seed)

    def make_random_play() -> dict:
        team = rng.choice(["H", "H", "G", "G", "other", None])
        player, recipient = (
            rng.choice(["H1", "H2", "H3", "G1", "G2", None]) for _ in range(2)
        )
        phase = rng.choice([1, 2, 3, None])
        direction = rng.choice(["forward", None])
        details = {"_BallPossessionPhase": phase, "Pass": {"_Direction": direction}}
        return play(team, player, recipient, rng.random() < 0.7, **details)

    def make_random_shot() -> dict:
        options = {
            "_Team": ["H", "G", None],
            "_xG": [0.25, None],
            "SuccessfulShot": [{}, None],
        }
        return {name: rng.choice(choices) for name, choices in options.items()}

    factories = {
        "Play": make_random_play,
        "FreeKick": lambda: {"Play": make_random_play()},
        "ThrowIn": lambda: {"Play": rng.choice([make_random_play(), None])},
        "ShotAtGoal": make_random_shot,
        "Penalty": lambda: {
            "Play": make_random_play(),
            "ShotAtGoal": make_random_shot(),
        },
        "RefereeBall": str,
    }
    rows = []
    for event_id in range(400):
        tags = rng.choices(
            list(factories), weights=[6, 2, 1, 2, 1, 1], k=rng.choice([0, 1, 1, 1, 2])
        )
        frame = (
            rng.choice([10_000, 10_120, 100_000, 200_000]) + rng.randint(-10, 150) / 2
        )
        coordinates = {
            f"{axis}{suffix}_position": (
                None if rng.random() < 0.03 else float(rng.randint(0, extent))
            )
            for axis, extent in (("x", 105), ("y", 68))
            for suffix in ("", "_source")
        }
        event = make_event(
            event_id,
            frame,
            rng.choice(match_ids),
            coordinates,
            **{tag: factories[tag]() for tag in tags},
        )
        rows += [event] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def make_tracking_line(rows: list[dict]) -> str:
    """Serialize position rows from one frame as a JSON line."""

    def serialize_fields(row: dict, fields: tuple) -> dict:
        attributes = {field.source: row.get(field.column) for field in fields}
        return {
            key: _as_text(value)
            for key, value in attributes.items()
            if value is not None
        }

    entries = [
        {
            "FrameSet": serialize_fields(row, schemas.FRAME_SET_FIELDS),
            "Frame": serialize_fields(row, schemas.FRAME_FIELDS),
        }
        for row in rows
    ]
    return json.dumps({"n": rows[0]["frame_id"], "frames": entries})


def tracking_lines(rows: list[dict]) -> list[str]:
    rows_by_frame: dict[tuple, list[dict]] = {}
    for row in rows:
        rows_by_frame.setdefault((row["match_id"], row["frame_id"]), []).append(row)
    return [make_tracking_line(frame_rows) for frame_rows in rows_by_frame.values()]


def make_match_sheet_xml(
    match_id: str = "M",
    pitch_x: object = 105,
    home: str = "H",
    guest: str = "G",
    inner_xml: str = "",
) -> str:
    return f"""<?xml version="1.0" encoding="UTF-8"?>
<PutDataRequest><MatchInformation>
<General MatchId="{match_id}" HomeTeamId="{home}" GuestTeamId="{guest}" Result="2:1"/>
<Environment PitchX="{pitch_x}" PitchY="68"/>{inner_xml}
</MatchInformation></PutDataRequest>"""


def make_event_xml(event_id: object, children: str = "", attributes: str = "") -> str:
    envelope = f'EventId="{event_id}" MatchId="M" EventTime="2024-01-01T16:30:00+01:00" {attributes}'
    return f"<Event {envelope}>{children}</Event>"


def make_event_file_xml(*elements: str) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n<PutDataRequest>\n'
        + "\n".join(elements)
        + "\n</PutDataRequest>\n"
    )


def make_line_archive_rows(texts: list[str | None], first_id: int = 1) -> list[dict]:
    return [
        {"line_id": n, "file_name": "tracking.jsonl", "json_text": text}
        for n, text in enumerate(texts, first_id)
    ]


def make_file_archive_rows(texts: list[str | None]) -> list[dict]:
    return [
        {"file_id": n, "file_name": f"file{n}.xml", "xml_text": text}
        for n, text in enumerate(texts, 1)
    ]


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def positions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, rows, schemas.POSITIONS_SCHEMA)


def matches(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, list(rows), schemas.MATCH_INFO_SCHEMA)


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, rows, EVENTS)


def make_line_archive_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, make_line_archive_rows(texts), schemas.LINE_ARCHIVE_SCHEMA)


def make_file_archive_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, make_file_archive_rows(texts), schemas.FILE_ARCHIVE_SCHEMA)


def write_table(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_folder(folder: Path, contents: dict[str, str]) -> str:
    folder.mkdir(parents=True)
    for name, text in contents.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def _as_text(value: object) -> str:
    return value.isoformat() if isinstance(value, datetime) else str(value)
