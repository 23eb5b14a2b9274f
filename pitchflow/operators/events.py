"""Classify and flatten match events, and extract their plays.

Events have their 13 shared attributes as columns and their child elements in the `detail` struct. All
projections are generated from the input schema, so missing event types and fields are tolerated.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct, when
from pyspark.sql.types import ArrayType, DataType, StructType

from pitchflow.sources.event_schema import DETAIL, ENVELOPE, EVENT_TYPES
from pitchflow.sources.fields import (
    BOOLEAN,
    DOUBLE,
    LONG,
    Field,
    FieldPath,
    field_or_null,
    iter_leaf_fields,
    quoted,
    text_literal,
    get_nested_type,
)

ENVELOPE_COLUMNS = tuple(field.column for field in ENVELOPE)
LOCATION_COLUMNS = ENVELOPE_COLUMNS[:7]
FLATTEN_DEPTH = 4

# The two values of a play's `evaluation` in the feed.
COMPLETED = "successfullyCompleted"
UNSUCCESSFUL = "unsuccessful"

# Paths under `detail` that can contain a play, keyed by play context.
PLAY_PATHS: Mapping[str, FieldPath] = {
    "direct": ("Play",),
    **{
        restart: (restart, "Play")
        for restart in ("KickOff", "FreeKick", "CornerKick", "GoalKick", "ThrowIn")
    },
}

# Play columns, keyed by the path of their parent element relative to the play.
PLAY_FIELDS: Mapping[FieldPath, Sequence[Field]] = {
    (): (
        Field("player", "_Player"),
        Field("recipient", "_Recipient"),
        Field("team", "_Team"),
        Field("ball_possession_phase", "_BallPossessionPhase", LONG),
        Field("evaluation", "_Evaluation"),
        Field("play_angle", "_PlayAngle", DOUBLE),
        Field("height", "_Height"),
        Field("distance", "_Distance"),
        Field("from_open_play", "_FromOpenPlay", BOOLEAN),
        Field("semi_field", "_SemiField", BOOLEAN),
        Field("penalty_box", "_PenaltyBox", BOOLEAN),
        Field("flat_cross", "_FlatCross", BOOLEAN),
        Field("play_origin", "_PlayOrigin"),
        Field("play_rotation", "_Rotation"),
        Field("goalkeeper_action", "_GoalKeeperAction"),
    ),
    ("Pass",): (
        Field("pass_free_kick_layup", "_FreeKickLayup", BOOLEAN),
        Field("pass_direction", "_Direction"),
        Field("pass_one_two", "_OneTwo"),
    ),
    ("Cross",): (
        Field("cross_side", "_Side"),
        Field("cross_goalkeeper", "_GoalKeeper"),
        Field("cross_goalkeeper_interference", "_GoalKeeperInterference"),
    ),
}
PLAY_ORDER = ("event_time", "event_id", "play_context")


def has_detail_element(events: DataFrame, *path: str) -> Column:
    """Return whether an event has an element at `path` under `detail`."""
    return F.expr(_is_present_sql(events, path))


def get_detail_attribute(events: DataFrame, *path: str) -> Column:
    """Return an attribute declared in `DETAIL`, or null if it is missing from the schema of `events`."""
    return F.expr(
        field_or_null(events.schema, ("detail", *path), get_nested_type(DETAIL, path))
    )


def get_shot_or_penalty(events: DataFrame) -> Column:
    """Return an event's shot, or else its penalty, as a (`team`, `player`, `scored`, `chance`) struct, or null."""

    def extract_shot(*path: str) -> Column:
        shot = struct(
            get_detail_attribute(events, *path, "_Team").alias("team"),
            get_detail_attribute(events, *path, "_Player").alias("player"),
            has_detail_element(events, *path, "SuccessfulShot").alias("scored"),
            get_detail_attribute(events, *path, "_xG").alias("chance"),
        )
        return when(has_detail_element(events, *path), shot)

    return coalesce(extract_shot("ShotAtGoal"), extract_shot("Penalty", "ShotAtGoal"))


def event_type(events: DataFrame, types: Sequence[str] = EVENT_TYPES) -> Column:
    """Return the last entry of `types` present as a child of the event, or null if none is present."""
    candidates = (
        _name_if_present_sql(events, (name,), name) for name in reversed(types)
    )
    return F.expr(f"coalesce({', '.join(candidates)})")


def select_event_envelope(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the shared event attributes, `event_type` and any extra columns."""
    return events.select(
        *ENVELOPE_COLUMNS, event_type(events).alias("event_type"), *extra_columns
    )


def to_flat_column_name(path: FieldPath) -> str:
    """Convert a nested field path to a flat column name: `ShotAtGoal._xG` becomes `shot_at_goal__x_g`."""
    return "__".join(
        re.sub("(?<=.)(?=[A-Z])", "_", name.lstrip("_")).lower() for name in path
    )


def get_detail_leaf_types(
    events: DataFrame, max_depth: int = FLATTEN_DEPTH
) -> dict[FieldPath, DataType]:
    """Return the type of each leaf field under `detail`, treating structs at `max_depth` as leaves."""
    return dict(iter_leaf_fields(events.schema["detail"].dataType, max_depth))


def flatten_events(
    events: DataFrame,
    types: Sequence[str] = EVENT_TYPES,
    max_depth: int = FLATTEN_DEPTH,
) -> DataFrame:
    """Flatten the given event types to one column per field, serializing arrays and deeper structs as JSON."""
    columns = []
    for path, data_type in get_detail_leaf_types(events, max_depth).items():
        if path[0] in types and len(path) > 1:
            expr = quoted("detail", *path)
            is_nested = isinstance(data_type, ArrayType | StructType)
            columns.append(
                f"{f'to_json({expr})' if is_nested else expr} AS {quoted(to_flat_column_name(path))}"
            )
    typed_events = events.withColumn("event_type", event_type(events, types))
    return typed_events.selectExpr(*ENVELOPE_COLUMNS, "event_type", *columns)


def all_plays(
    events: DataFrame,
    paths: Mapping[str, FieldPath] = PLAY_PATHS,
    envelope: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Extract one row per pass or cross at any of `paths`, with its event's `envelope` columns, in a single scan."""
    # Build each column's array across all paths first, because Spark does not prune `detail` through an explode.
    array_exprs = {"play_context": play_contexts_sql(events, paths)}
    for child_path, fields in PLAY_FIELDS.items():
        for field in fields:
            field_paths = (
                ("detail", *path, *child_path, field.source) for path in paths.values()
            )
            field_exprs = (
                field_or_null(events.schema, field_path, field.type)
                for field_path in field_paths
            )
            array_exprs[field.column] = f"array({', '.join(field_exprs)})"
    play_indices_sql = ", ".join(
        f"nvl2(play_context[{index}], {index}, -1)" for index in range(len(paths))
    )
    return (
        events.selectExpr(
            *envelope, *(f"{expr} AS {column}" for column, expr in array_exprs.items())
        )
        .selectExpr(
            "*", f"explode(array_remove(array({play_indices_sql}), -1)) AS _path"
        )
        .selectExpr(
            *envelope, *(f"get({column}, _path) AS {column}" for column in array_exprs)
        )
    )


def extract_plays_at_path(
    events: DataFrame, path: FieldPath, context: str
) -> DataFrame:
    """Extract the plays at one path under `detail`, labelled with `context`."""
    return all_plays(events, {context: path})


def extract_distinct_plays(events: DataFrame, *columns: str) -> DataFrame:
    """Extract deduplicated plays with their key and the given columns. Events with the same id are duplicates."""
    return (
        all_plays(events, envelope=ENVELOPE_COLUMNS)
        .select("event_id", "play_context", *columns)
        .distinct()
    )


def play_contexts_sql(events: DataFrame, paths: Mapping[str, FieldPath]) -> str:
    """Build a SQL array with one entry per path: the context name if a play is present, otherwise null."""
    return f"array({', '.join(_name_if_present_sql(events, path, context) for context, path in paths.items())})"


def _name_if_present_sql(events: DataFrame, path: FieldPath, name: str) -> str:
    return f"if({_is_present_sql(events, path)}, {text_literal(name)}, NULL)"


def _is_present_sql(events: DataFrame, path: FieldPath) -> str:
    full_path = ("detail", *path)
    return (
        "false"
        if get_nested_type(events.schema, full_path) is None
        else f"{quoted(*full_path)} IS NOT NULL"
    )
