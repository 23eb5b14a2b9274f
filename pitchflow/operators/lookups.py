"""Join small per-match lookup tables onto tables of any size.

Lookup tables grow with the number of matches, so their size is measured before they are broadcast.
Above the broadcast threshold the join is salted, because a single match may skew the large side.
Spark's own size estimate is based on compressed file sizes and can be far too low. For that reason, joins
elsewhere use a `merge` hint when both sides grow with the input row count.
"""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StringType

from pitchflow.config import DEFAULT, Config

MATCH_CONTEXT_COLUMNS = ("home_team_id", "guest_team_id", "pitch_x", "pitch_y")

_NUM_SALT_BUCKETS = 64
_BYTES_PER_FIELD = 16
_context_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame with a flat schema. Triggers a small Spark job."""
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += zeroifnull(octet_length(field.name))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def estimate_context_bytes(match_info: DataFrame) -> int:
    """Estimate the size of the match context table (one row per match). The result is cached per DataFrame."""
    if match_info not in _context_size_cache:
        _context_size_cache[match_info] = estimate_size_bytes(
            match_info.select("match_id", *MATCH_CONTEXT_COLUMNS)
        )
    return _context_size_cache[match_info]


def broadcast_if_small(
    df: DataFrame, size_bytes: int | None = None, config: Config = DEFAULT
) -> DataFrame:
    """Hint a broadcast join if `df` fits the threshold, otherwise a sort-merge join. Estimates the size if omitted."""
    size_bytes = estimate_size_bytes(df) if size_bytes is None else size_bytes
    return broadcast(df) if size_bytes <= config.broadcast_bytes else df.hint("merge")


def lookup_by_key(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    lookup_bytes: int,
    config: Config = DEFAULT,
) -> DataFrame:
    """Left join `lookup` using a broadcast or salted join, based on `lookup_bytes`, an upper bound on its size."""
    if lookup_bytes <= config.broadcast_bytes:
        return df.join(broadcast(lookup), list(join_keys), "left")
    # Salting by input partition distributes even identical rows and is deterministic across task retries.
    salted = df.withColumn("_salt", spark_partition_id() % _NUM_SALT_BUCKETS)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], "left").drop("_salt")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Drop rows with no match in `keys_df` using a broadcast semi join. No-op if it is too large to broadcast."""
    if estimate_size_bytes(keys_df) > config.broadcast_bytes:
        return df
    return df.join(broadcast(keys_df), keys_df.columns, "left_semi")


def attach_match_context(
    df: DataFrame, match_info: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Add the two team ids and the pitch size of each row's match."""
    context = match_info.select("match_id", *MATCH_CONTEXT_COLUMNS)
    return lookup_by_key(
        df, context, ["match_id"], estimate_context_bytes(match_info), config
    )


def match_teams(match_info: DataFrame) -> DataFrame:
    """Return two rows per match, pairing each team with its opponent."""
    return match_info.selectExpr(
        "match_id",
        "stack(2, home_team_id, guest_team_id, guest_team_id, home_team_id) AS (team_id, opponent_id)",
    )


def filter_to_match_teams(
    df: DataFrame, match_info: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Keep the rows of each match's home and guest team."""
    is_match_team = col("team_id").isin(col("home_team_id"), col("guest_team_id"))
    return (
        attach_match_context(df, match_info, config)
        .filter(is_match_team)
        .select(*df.columns)
    )


def get_roster_entries(players: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct roster entries of each match, with the given columns."""
    return players.select("match_id", "person_id", *columns).distinct()


def join_match_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join two summaries, each with one row per match, on `match_id`."""
    return left.join(right, "match_id")
