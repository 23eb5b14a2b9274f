"""Voronoi-based space control: the share of the pitch each team controls."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from pitchflow.config import ALIVE, DEFAULT, Config
from pitchflow.functions.voronoi import compute_home_shares
from pitchflow.operators.directions import SIDES, attach_orientation
from pitchflow.operators.frames import ball_column, nest_frames
from pitchflow.operators.positions import SECTION_KEY, filter_entities
from pitchflow.shipping import ship_package
from pitchflow.sources.fields import all_not_null

_MAX_COMPARISONS_PER_BATCH = 500_000


def compute_space_control(
    positions: DataFrame, match_info: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Compute the share of the pitch, and of each third, where each team has the nearest player, per live frame.

    Thirds are numbered from the team's own goal. Goalkeepers and players outside the pitch are included.
    Frames require a known pitch size, both attacking directions and at least one player with coordinates
    per team. The areas are exact, not sampled.
    """
    frames = nest_frames(
        filter_entities(positions, "non_referee"), ("x", "y"), ["ball_status"]
    )
    live_frames = attach_orientation(
        frames.filter(col(ball_column("ball_status")) == ALIVE),
        positions,
        match_info,
        config,
    )
    valid_players_sql = "filter(entities, e -> e.team_id = {}_team_id AND e.x IS NOT NULL AND e.y IS NOT NULL)".format
    valid_frames = (
        live_frames.filter(
            all_not_null(["pitch_x", "pitch_y", "home_direction", "guest_direction"])
        )
        .withColumns({side: expr(valid_players_sql(side)) for side in SIDES})
        .filter("size(home) > 0 AND size(guest) > 0")
    )
    ship_package(positions.sparkSession)
    udf_args = (
        "concat(home.x, guest.x)",
        "concat(home.y, guest.y)",
        "size(home)",
        "pitch_x",
        "pitch_y",
    )
    frame_shares = valid_frames.withColumn(
        "shares", arrow_udf(_compute_home_shares, "array<double>")(*map(expr, udf_args))
    )
    team_shares = frame_shares.selectExpr(
        *SECTION_KEY,
        "frame_id",
        """stack(2,
            home_team_id, size(home), home_direction, shares,
            guest_team_id, size(guest), guest_direction, transform(shares, share -> 1 - share)
        ) AS (team_id, n_players, direction, shares)""",
    )
    return team_shares.selectExpr(
        *SECTION_KEY,
        "frame_id",
        "team_id",
        "bigint(n_players) AS n_players",
        "(shares[0] + shares[1] + shares[2]) / 3 AS control_share",
        "shares[1 - direction] AS first_third_share",
        "shares[1] AS second_third_share",
        "shares[1 + direction] AS final_third_share",
    )


def _compute_home_shares(
    x: pa.Array, y: pa.Array, n_home: pa.Array, length: pa.Array, width: pa.Array
) -> pa.Array:
    """Compute the home team's share of each third, batching frames by player count.

    Home players must come first in each frame's `x` and `y` arrays.
    """
    player_counts = x.value_lengths().to_numpy()
    pitch_sizes = np.column_stack([length, width])
    offsets = np.cumsum(player_counts) - player_counts
    xs = x.flatten().to_numpy()
    ys = y.flatten().to_numpy()
    shares = np.empty((len(player_counts), 3))
    for n_players in np.unique(player_counts).tolist():
        frame_idx = np.flatnonzero(player_counts == n_players)
        batch_size = max(1, _MAX_COMPARISONS_PER_BATCH // n_players**3)
        for batch_idx in np.split(
            frame_idx, range(batch_size, len(frame_idx), batch_size)
        ):
            player_idx = offsets[batch_idx, None] + np.arange(n_players)
            is_home = np.arange(n_players) < n_home.to_numpy()[batch_idx, None]
            shares[batch_idx] = compute_home_shares(
                xs[player_idx], ys[player_idx], is_home, pitch_sizes[batch_idx]
            )
    return pa.ListArray.from_arrays(
        np.arange(0, shares.size + 1, 3, np.int32), shares.ravel()
    )
