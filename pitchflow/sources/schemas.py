"""Field mappings and table schemas for the tracking feed and match sheets."""

from pyspark.sql.types import ArrayType

from pitchflow.sources.fields import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    Field,
    struct_of,
    table_schema,
    string_schema,
)

# Tracking feed: one JSON line per frame, with an entry for each tracked entity.
FRAME_NUMBER_FIELD = Field("frame_id", "n", LONG)
FRAME_SET_FIELDS = (
    Field("match_id", "MatchId"),
    Field("game_section", "GameSection"),
    Field("team_id", "TeamId"),
    Field("person_id", "PersonId"),
)
FRAME_FIELDS = (
    Field("timestamp", "T", TIMESTAMP),
    Field("x", "X", DOUBLE),
    Field("y", "Y", DOUBLE),
    Field("z", "Z", DOUBLE),
    Field("speed", "S", DOUBLE),
    Field("distance", "D", DOUBLE),
    Field("acceleration", "A", DOUBLE),
    Field("m_flag", "M", INT),
    Field("ball_possession", "BallPossession", INT),
    Field("ball_status", "BallStatus", INT),
)
TRACKING_LINE_SCHEMA = string_schema(
    [FRAME_NUMBER_FIELD],
    frames=ArrayType(
        struct_of(
            FrameSet=string_schema(FRAME_SET_FIELDS), Frame=string_schema(FRAME_FIELDS)
        )
    ),
)

# Match sheets: the attributes of each XML element. Spark prefixes attribute names with an underscore.
GENERAL_FIELDS = (
    Field("match_id", "_MatchId"),
    Field("competition_name", "_CompetitionName"),
    Field("competition_id", "_CompetitionId"),
    Field("match_day", "_MatchDay", LONG),
    Field("season", "_Season"),
    Field("season_id", "_SeasonId"),
    Field("home_team", "_HomeTeamName"),
    Field("home_team_id", "_HomeTeamId"),
    Field("guest_team", "_GuestTeamName"),
    Field("guest_team_id", "_GuestTeamId"),
    Field("result", "_Result"),
    Field("match_title", "_MatchTitle"),
    Field("kickoff_time", "_KickoffTime", TIMESTAMP),
    Field("planned_kickoff_time", "_PlannedKickoffTime", TIMESTAMP),
    Field("type_of_sport", "_TypeOfSport"),
    Field("match_type", "_Type"),
    Field("host", "_Host"),
)
ENVIRONMENT_FIELDS = (
    Field("stadium", "_StadiumName"),
    Field("stadium_id", "_StadiumId"),
    Field("country", "_Country"),
    Field("spectators", "_NumberOfSpectators", LONG),
    Field("stadium_capacity", "_StadiumCapacity", LONG),
    Field("sold_out", "_SoldOut", BOOLEAN),
    Field("temperature", "_Temperature", DOUBLE),
    Field("air_humidity", "_AirHumidity", DOUBLE),
    Field("air_pressure", "_AirPressure", DOUBLE),
    Field("precipitation", "_Precipitation"),
    Field("roof", "_Roof"),
    Field("floodlight", "_Floodlight"),
    Field("neutral_venue", "_NeutralVenue", BOOLEAN),
    Field("pitch_x", "_PitchX", DOUBLE),
    Field("pitch_y", "_PitchY", DOUBLE),
)
PLAYING_TIME_FIELDS = (
    Field("playing_time_first_half", "_PlayingTimeFirstHalf", LONG),
    Field("playing_time_second_half", "_PlayingTimeSecondHalf", LONG),
    Field("total_time_first_half", "_TotalTimeFirstHalf", LONG),
    Field("total_time_second_half", "_TotalTimeSecondHalf", LONG),
)
TEAM_FIELDS = (
    Field("team_id", "_TeamId"),
    Field("team_name", "_TeamName"),
    Field("team_role", "_Role"),
    Field("line_up", "_LineUp"),
)
PERSON_FIELDS = (
    Field("person_id", "_PersonId"),
    Field("first_name", "_FirstName"),
    Field("last_name", "_LastName"),
    Field("short_name", "_Shortname"),
)
PLAYER_FIELDS = (
    *PERSON_FIELDS,
    Field("shirt_number", "_ShirtNumber", LONG),
    Field("playing_position", "_PlayingPosition"),
    Field("starting", "_Starting", BOOLEAN),
    Field("team_leader", "_TeamLeader", BOOLEAN),
)
OFFICIAL_FIELDS = (*PERSON_FIELDS, Field("role", "_Role"))
MATCH_SHEET_SCHEMA = struct_of(
    General=string_schema(GENERAL_FIELDS),
    Environment=string_schema(ENVIRONMENT_FIELDS),
    OtherGameInformation=string_schema(PLAYING_TIME_FIELDS),
    Teams=struct_of(
        Team=ArrayType(
            string_schema(
                TEAM_FIELDS,
                Players=struct_of(Player=ArrayType(string_schema(PLAYER_FIELDS))),
                TrainerStaff=struct_of(
                    Trainer=ArrayType(string_schema(OFFICIAL_FIELDS))
                ),
            )
        )
    ),
    Referees=struct_of(Referee=ArrayType(string_schema(OFFICIAL_FIELDS))),
)

# `General` fields that are denormalized onto every official and player row.
_COMPETITION_COLUMNS = ("match_id", "competition_name", "match_day", "season")
_FIXTURE_COLUMNS = (
    *_COMPETITION_COLUMNS,
    "home_team",
    "guest_team",
    "result",
    "kickoff_time",
)
OFFICIAL_CONTEXT_FIELDS = tuple(
    field for field in GENERAL_FIELDS if field.column in _COMPETITION_COLUMNS
)
PLAYER_CONTEXT_FIELDS = tuple(
    field for field in GENERAL_FIELDS if field.column in _FIXTURE_COLUMNS
)

# Schemas of the stored tables, and of the archives that hold one row per raw line or file.
POSITIONS_SCHEMA = table_schema([FRAME_NUMBER_FIELD, *FRAME_SET_FIELDS, *FRAME_FIELDS])
MATCH_INFO_SCHEMA = table_schema(
    [*GENERAL_FIELDS, *ENVIRONMENT_FIELDS, *PLAYING_TIME_FIELDS]
)
MATCH_PLAYERS_SCHEMA = table_schema(
    [*PLAYER_CONTEXT_FIELDS, *TEAM_FIELDS, *PLAYER_FIELDS]
)
LINE_ARCHIVE_SCHEMA = struct_of(
    line_id=LONG, file_name=TEXT, received_at=TIMESTAMP, json_text=TEXT
)
FILE_ARCHIVE_SCHEMA = struct_of(
    file_id=LONG, file_name=TEXT, received_at=TIMESTAMP, xml_text=TEXT
)
