"""Exact Voronoi pitch control (the share of the pitch closest to a team's players), vectorized over frames.

Along the y axis, control changes only at Voronoi edges between opposing players. A team's area is therefore
the full pitch width wherever it controls the top touchline, adjusted by the signed area below each edge.
An edge is the segment of two players' perpendicular bisector on which no other player is closer.
"""

import numpy as np

_THIRD_BOUNDARIES = np.array([-3, -1, 1, 3]) / 6


def compute_home_shares(
    x: np.ndarray, y: np.ndarray, is_home: np.ndarray, pitch_size: np.ndarray
) -> np.ndarray:
    """Compute the home team's share of each third, ordered from negative to positive x. Ties are split evenly.

    `x`, `y` and `is_home` have shape (frames, players). `pitch_size` holds the length and width per frame.
    """
    colocated = (x[:, :, None] == x[:, None]) & (y[:, :, None] == y[:, None])
    has_home, has_guest = (
        (colocated & team_mask[:, None]).any(axis=2)
        for team_mask in (is_home, ~is_home)
    )
    # Deduplicate players with identical coordinates, keeping the first as the Voronoi site.
    is_site = ~np.tril(colocated, -1).any(axis=2)
    home_weight = has_home / (has_home + has_guest.astype(float))
    bounds = pitch_size[:, :1] * _THIRD_BOUNDARIES
    half_width = pitch_size[:, 1] / 2

    def clip_line_to_cell(
        frame: np.ndarray, players: list[np.ndarray], line: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per third, the x interval of the line y = intercept + slope * x where `players` are closest."""
        intercept, slope = (values[:, None] for values in line)
        site_x = x[frame, players[0], None]
        site_y = y[frame, players[0], None]
        dx, dy = x[frame] - site_x, y[frame] - site_y
        # Every other site adds the half-plane constraint coeff * x <= limit.
        coeff = dx + slope * dy
        limit = dx * (site_x + dx / 2) + dy * (site_y + dy / 2 - intercept)
        is_other_site = ~np.logical_or.reduce(
            [colocated[frame, player] for player in players]
        )
        intersection_x = limit / np.where(coeff == 0, 1, coeff)
        start = np.where(is_other_site & (coeff < 0), intersection_x, -np.inf).max(
            axis=1, keepdims=True
        )
        end = np.where(is_other_site & (coeff > 0), intersection_x, np.inf).min(
            axis=1, keepdims=True
        )
        end[(is_other_site & (coeff == 0) & (limit < 0)).any(axis=1)] = -np.inf
        start, end = (
            np.clip(endpoint, bounds[frame, :-1], bounds[frame, 1:])
            for endpoint in (start, end)
        )
        return start, np.maximum(start, end)

    area = np.zeros((len(x), len(_THIRD_BOUNDARIES) - 1))
    # Coordinates are whole centimetres, so no edge coincides with a line just inside the touchline.
    top_y = half_width - 1e-7
    frame, player = np.nonzero(is_site & has_home)
    start, end = clip_line_to_cell(
        frame, [player], (top_y[frame], np.zeros(len(frame)))
    )
    np.add.at(
        area,
        frame,
        (home_weight[frame, player] * pitch_size[frame, 1])[:, None] * (end - start),
    )

    candidate_edges = (
        is_site[:, :, None]
        & is_site[:, None]
        & (home_weight[:, :, None] != home_weight[:, None])
    )
    frame, below, above = np.nonzero(candidate_edges & (y[:, :, None] < y[:, None]))
    slope = (x[frame, below] - x[frame, above]) / (y[frame, above] - y[frame, below])
    intercept = (
        y[frame, below] + y[frame, above] - slope * (x[frame, below] + x[frame, above])
    ) / 2
    start, end = clip_line_to_cell(frame, [below, above], (intercept, slope))
    # Clip edges to the touchlines. Horizontal edges get a negligible slope to avoid division by zero.
    touchline_x = np.sort(
        (np.array([-half_width[frame], top_y[frame]]) - intercept)
        / np.where(slope, slope, 1e-30),
        axis=0,
    )
    start, end = (
        np.clip(endpoint, *touchline_x[:, :, None]) for endpoint in (start, end)
    )
    mean_height = (intercept + half_width[frame])[:, None] + slope[:, None] * (
        start + end
    ) / 2
    np.add.at(
        area,
        frame,
        (home_weight[frame, below] - home_weight[frame, above])[:, None]
        * (end - start)
        * mean_height,
    )
    return np.clip(area / (np.diff(bounds) * pitch_size[:, 1:]), 0, 1)
