"""Event feed schema: the attributes common to all events and the known child elements."""

from pyspark.sql.types import ArrayType, DataType, StructType

from pitchflow.sources.fields import (
    BOOLEAN,
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP,
    Field,
    struct_of,
    table_schema,
)

ENVELOPE = (
    Field("event_id", "_EventId", LONG),
    Field("match_id", "_MatchId"),
    Field("event_time", "_EventTime", TIMESTAMP),
    Field("x_position", "_X-Position", DOUBLE),
    Field("y_position", "_Y-Position", DOUBLE),
    Field("x_source_position", "_X-Source-Position", DOUBLE),
    Field("y_source_position", "_Y-Source-Position", DOUBLE),
    Field("x_position_from_tracking", "_X-PositionFromTracking", DOUBLE),
    Field("y_position_from_tracking", "_Y-PositionFromTracking", DOUBLE),
    Field("start_frame", "_StartFrame", LONG),
    Field("end_frame", "_EndFrame", LONG),
    Field("calculated_frame", "_CalculatedFrame", LONG),
    Field("calculated_timestamp", "_CalculatedTimestamp", TIMESTAMP),
)

# Types of the non-string attributes of child elements. An attribute has the same type in every element.
_ATTRIBUTE_TYPES = {
    name: data_type
    for data_type, names in (
        (LONG, "AmountOfDefenders BallPossessionPhase GoalZone Seconds ShotOrigin"),
        (
            DOUBLE,
            "AngleToGoal DistanceToGoal GoalDistanceGoalkeeper PlayAngle PlayerSpeed Pressure xG",
        ),
        (
            BOOLEAN,
            """AfterFreeKick BlockedByOwnTeam CounterAttack FlatCross FreeKickLayup FromOpenPlay GoalPrevented
            InsideBox PenaltyBox PossessionChange SemiField Solo""",
        ),
    )
    for name in names.split()
}


def _element_schema(attributes: str, **children: DataType) -> StructType:
    return struct_of(
        **{f"_{name}": _ATTRIBUTE_TYPES.get(name, TEXT) for name in attributes.split()},
        **children,
    )


def _play_schema(extra_attributes: str, **children: DataType) -> StructType:
    common_attributes = """Player Recipient Team BallPossessionPhase Evaluation PlayAngle Height Distance FromOpenPlay
        SemiField PenaltyBox PlayOrigin"""
    return _element_schema(f"{common_attributes} {extra_attributes}", **children)


_ACTION = _element_schema("Player Team")
_SET_PIECE_PASS = _element_schema("FreeKickLayup Direction")
_CROSS = _element_schema("Side GoalKeeper GoalKeeperInterference")
_CROSSED_SET_PIECE = _element_schema(
    "Team", Play=_play_schema("FlatCross Rotation", Pass=_SET_PIECE_PASS, Cross=_CROSS)
)

SHOT = _element_schema(
    """Player Team BallPossessionPhase TypeOfShot ExtendedTypeOfShot OtherShot ShotOrigin SetupOrigin BuildUp
    AfterFreeKick xG DistanceToGoal AngleToGoal GoalDistanceGoalkeeper InsideBox AmountOfDefenders Pressure
    PlayerSpeed ChanceEvaluation ShotCondition ShotContribution SignificanceEvaluation SitterContribution
    CounterAttack TakerSetup TakerBallControl AssistAction AssistShotAtGoal AssistTypeShotAtGoal""",
    SuccessfulShot=_element_schema(
        """CurrentResult GoalZone Assist AssistType AssistContribution Solo DeflectionKeeper DeflectionPlayer
        Error RefDecisionEvaluation"""
    ),
    SavedShot=_element_schema("GoalKeeper SaveType SaveResult SaveEvaluation"),
    ShotWide=_element_schema("Placing PitchMarking"),
    ShotWoodWork=_element_schema("Location"),
    BlockedShot=_element_schema("Player BlockedByOwnTeam GoalPrevented"),
)

# The 32 known event types, in alphabetical order.
DETAIL = struct_of(
    BallClaiming=_ACTION,
    BallDeflection=_ACTION,
    Caution=_element_schema("Player Team CardColor"),
    CautionTeamofficial=_element_schema("Team CardColor"),
    ChanceWithoutShot=_ACTION,
    CornerKick=_CROSSED_SET_PIECE,
    Delete=_element_schema("Reason"),
    FairPlay=_ACTION,
    FinalWhistle=_element_schema("GameSection FinalResult"),
    Foul=_element_schema("Fouler Fouled TeamFouler TeamFouled", Tag=ArrayType(TEXT)),
    FreeKick=_CROSSED_SET_PIECE,
    GoalDisallowed=_ACTION,
    GoalKick=_element_schema(
        "Team", Play=_play_schema("GoalKeeperAction", Pass=_SET_PIECE_PASS)
    ),
    KickOff=_element_schema("Team", Play=_play_schema("", Pass=_SET_PIECE_PASS)),
    Nutmeg=_ACTION,
    Offside=_ACTION,
    OtherBallAction=_element_schema("Player Team BallPossessionPhase"),
    OtherPlayerAction=_ACTION,
    Penalty=_element_schema(
        "Team",
        Play=_element_schema("Player Team Evaluation"),
        ShotAtGoal=_element_schema(
            "Player Team xG",
            SuccessfulShot=_element_schema(
                "CurrentResult", Placement=_element_schema("Height Side")
            ),
        ),
    ),
    PenaltyNotAwarded=_ACTION,
    Play=_play_schema(
        "FlatCross Rotation GoalKeeperAction",
        Pass=_element_schema("FreeKickLayup Direction OneTwo"),
        Cross=_CROSS,
    ),
    PlayerNotSentOff=_ACTION,
    PossessionLossBeforeGoal=_ACTION,
    RefereeBall=TEXT,
    Run=_ACTION,
    ShotAtGoal=SHOT,
    SitterPrevented=_ACTION,
    SpectacularPlay=_ACTION,
    Substitution=_element_schema("Team PlayerOut PlayerIn"),
    TacklingGame=_element_schema("Winner WinnerTeam Loser LoserTeam PossessionChange"),
    ThrowIn=_element_schema(
        "Team", Play=_play_schema("", Pass=_element_schema("Direction"))
    ),
    VideoAssistantAction=_element_schema(
        "Decision Comment", Review=ArrayType(_element_schema("Camera Seconds"))
    ),
)
EVENT_TYPES = tuple(DETAIL.names)

EVENTS = table_schema(ENVELOPE).add("detail", DETAIL)
