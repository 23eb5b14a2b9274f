"""Tracking feed constants and per-task size limits."""

from dataclasses import dataclass

# Values that the feed uses in `team_id`, `game_section`, `ball_possession` and `ball_status`.
BALL = "BALL"
REFEREE = "referee"
FIRST_HALF = "firstHalf"
SECOND_HALF = "secondHalf"
HOME, GUEST = 1, 2
DEAD, ALIVE = 0, 1


@dataclass(frozen=True)
class Config:
    """Settings shared by the operators.

    Attributes:
        frames_per_second: Frame rate of the tracking feed.
        first_half_start: Frame at which the first half kicks off.
        second_half_start: Frame at which the second half kicks off.
        extra_time_start: Frame at which extra time kicks off.
        opening_span: Number of frames after kick-off to search for the goalkeepers.
        grid_length: Length in metres of the reference pitch used for zones and goals.
        grid_width: Width in metres of the reference pitch.
        block_frames: Number of frames of a match that are sorted together in one task.
        block_seconds: Number of seconds of a match's events that are sorted together in one task.
        broadcast_bytes: Maximum measured size of a lookup table to broadcast.
        task_rows: Average position rows per task, small enough to sort in memory after enrichment.
        block_partitions: Number of partitions for frame blocks. Derived from `task_rows` by default.
        long_matches: Matches to split into frame blocks (default: all). Each remaining match is a single block.

    The last six settings only affect the physical plan, never the results.
    """

    frames_per_second: int = 25
    first_half_start: int = 10_000
    second_half_start: int = 100_000
    extra_time_start: int = 200_000
    opening_span: int = 200
    grid_length: float = 105.0
    grid_width: float = 68.0
    block_frames: int = 7_500
    block_seconds: int = 60
    broadcast_bytes: int = 128 * 1024 * 1024
    task_rows: int = 400_000
    block_partitions: int | None = None
    long_matches: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        for name in (
            "frames_per_second",
            "grid_length",
            "grid_width",
            "block_frames",
            "block_seconds",
            "task_rows",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    @property
    def half_starts(self) -> dict[str, int]:
        """The kick-off frame of each half."""
        return {FIRST_HALF: self.first_half_start, SECOND_HALF: self.second_half_start}


DEFAULT = Config()
