"""Pack items into fixed-capacity windows using multiway differencing (Karmarkar and Karp, 1982)."""

import heapq
import math
from collections.abc import Sequence

# A window's total length and the indices of its items.
Window = tuple[int, list[int]]


def build_balanced_windows(
    lengths: Sequence[int], capacity: int, max_windows: float = math.inf
) -> list[Window]:
    """Pack items into balanced windows, exceeding `capacity` only if `max_windows` is too low.

    Starts with the fewest windows that could hold all items. Whenever a window overflows, retries with
    enough additional windows to hold the total overflow.
    """
    if max(lengths) > capacity:
        raise ValueError("a piece is longer than a window")
    n_windows = math.ceil(sum(lengths) / capacity)
    while True:
        windows = partition_by_differencing(lengths, n_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow or n_windows >= max_windows:
            return windows
        n_windows = min(n_windows + math.ceil(overflow / capacity), max_windows)


def partition_by_differencing(lengths: Sequence[int], n_windows: int) -> list[Window]:
    """Partition items into `n_windows` windows, starting with one partial partition per item."""
    return merge_partitions(
        [[(length, [index])] for index, length in enumerate(lengths)], n_windows
    )


def merge_partitions(
    partial_partitions: Sequence[Sequence[Window]], n_windows: int
) -> list[Window]:
    """Merge partial partitions of `n_windows` windows each. Empty windows are omitted from the lists.

    Repeatedly merges the two partitions with the largest spread between maximum and minimum load until one
    remains. Each merge pairs the most loaded windows of one with the least loaded of the other.
    """

    def make_heap_entry(
        partition_id: int, max_load: int, windows: list[Window]
    ) -> tuple:
        min_load = windows[0][0] if len(windows) == n_windows else 0
        return min_load - max_load, partition_id, max_load, windows

    # Store each partition as a heap of windows to keep most merges cheap.
    partitions = [
        make_heap_entry(i, max(windows)[0], sorted(windows))
        for i, windows in enumerate(partial_partitions)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, others = heapq.heappop(partitions)
        if len(windows) < len(others):
            windows, others = others, windows
        # The most loaded windows on each side pair with empty ones, so only the least loaded need combining.
        overlap = range(len(windows) + len(others) - n_windows)
        ascending = [heapq.heappop(windows) for _ in overlap]
        descending = [heapq.heappop(others) for _ in overlap][::-1]
        max_load = max(max_load, other_max_load)
        for (load, items), (other_load, other_items) in zip(
            ascending, descending, strict=True
        ):
            others.append((load + other_load, items + other_items))
            max_load = max(max_load, load + other_load)
        for window in others:
            heapq.heappush(windows, window)
        heapq.heappush(partitions, make_heap_entry(partition_id, max_load, windows))
    return partitions[0][-1]
