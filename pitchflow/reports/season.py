"""Player season statistics, built from the match rosters and the event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from pitchflow.operators.events import (
    COMPLETED,
    all_plays,
    get_shot_or_penalty,
    get_detail_attribute,
)
from pitchflow.operators.positions import MATCH_PERSON_KEY

_PLAYER_SEASON_KEY = ("season", "team_id", "person_id")
_TOTAL_COLUMNS = (
    "n_starts",
    "n_appearances",
    "n_plays",
    "n_completed",
    "shots",
    "goals",
    "xg",
    "duels_won",
    "duels_lost",
    "xg_for",
    "xg_against",
)


def build_player_season_report(players: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate appearances, plays, shots and duels per season, team and player.

    Only matches with the player on the roster are included. Duplicate rows are counted once.

    `xg_for` and `xg_against` are the expected goals of the team and its opponents while the player was on
    the pitch: from kick-off or coming on (inclusive) until being substituted or shown a red card (exclusive).
    """
    shots = events.select(
        "event_id", "match_id", "event_time", get_shot_or_penalty(events).alias("shot")
    )
    shots = (
        shots.filter("shot IS NOT NULL")
        .select("event_id", "match_id", "event_time", "shot.*")
        .distinct()
    )
    player_match_stats = (
        players.selectExpr(
            "match_id", *_PLAYER_SEASON_KEY, "starting <=> true AS starts"
        )
        .distinct()
        .join(
            _aggregate_player_match_stats(events, shots).hint("merge"),
            list(MATCH_PERSON_KEY),
            "left",
        )
        .selectExpr(
            "*",
            "int(starts) AS n_starts",
            "int(starts OR came_on IS NOT NULL) AS n_appearances",
        )
    )
    # The join fan-out per shot is bounded by the size of the match roster.
    on_pitch_xg = (
        player_match_stats.filter("n_appearances = 1")
        .join(shots.hint("merge"), "match_id")
        .filter(
            "(starts OR event_time >= came_on) AND (went_off IS NULL OR event_time < went_off)"
        )
        .selectExpr(
            *_PLAYER_SEASON_KEY,
            "if(team = team_id, chance, 0) AS xg_for",
            "if(team != team_id, chance, 0) AS xg_against"
        )
    )
    all_stats = player_match_stats.unionByName(on_pitch_xg, allowMissingColumns=True)
    return all_stats.groupBy(*_PLAYER_SEASON_KEY).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS)
    )


def _aggregate_player_match_stats(events: DataFrame, shots: DataFrame) -> DataFrame:
    """Aggregate event statistics per player and match, with the earliest `came_on` and `went_off` times."""
    is_red_card = get_detail_attribute(events, "Caution", "_CardColor") == "red"
    player_by_action = {
        "came_on": get_detail_attribute(events, "Substitution", "_PlayerIn"),
        "replaced": get_detail_attribute(events, "Substitution", "_PlayerOut"),
        "sent_off": when(
            is_red_card, get_detail_attribute(events, "Caution", "_Player")
        ),
        "won": get_detail_attribute(events, "TacklingGame", "_Winner"),
        "lost": get_detail_attribute(events, "TacklingGame", "_Loser"),
    }
    actions_wide = events.select(
        "event_id",
        "match_id",
        "event_time",
        *(player.alias(action) for action, player in player_by_action.items())
    )
    actions_long = actions_wide.unpivot(
        ["event_id", "match_id", "event_time"], None, "deed", "person_id"
    )
    plays = all_plays(events).selectExpr(
        "event_id", "match_id", "play_context", "player AS person_id", "evaluation"
    )
    shot_actions = shots.selectExpr(
        "event_id",
        "match_id",
        "player AS person_id",
        "'shot' AS deed",
        "scored",
        "chance",
    )
    actions = actions_long.unionByName(plays, allowMissingColumns=True).unionByName(
        shot_actions, allowMissingColumns=True
    )

    def is_action(*action_types: str) -> Column:
        return col("deed").isin(*action_types)

    return (
        actions.filter("person_id IS NOT NULL")
        .distinct()
        .groupBy(*MATCH_PERSON_KEY)
        .agg(
            F.min(when(is_action("came_on"), col("event_time"))).alias("came_on"),
            F.min(when(is_action("replaced", "sent_off"), col("event_time"))).alias(
                "went_off"
            ),
            count("play_context").alias("n_plays"),
            count_if(col("evaluation") == COMPLETED).alias("n_completed"),
            count_if(is_action("shot")).alias("shots"),
            count_if("scored").alias("goals"),
            F.sum("chance").alias("xg"),
            count_if(is_action("won")).alias("duels_won"),
            count_if(is_action("lost")).alias("duels_lost"),
        )
    )
