"""Minimum bin slack packing (Gupta and Ho, 1999) over a histogram of lengths.

Runtime and plan size depend on the capacity and grow only logarithmically with the counts.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Placement(NamedTuple):
    """Window assignment for ``pieces`` consecutive items of one length, from ``first_rank`` on.

    Items are assigned round-robin to ``windows`` consecutive windows. ``position`` is the global
    offset of the first item across all concatenated windows.
    """

    length: int
    first_rank: int
    pieces: int
    position: int
    windows: int


def find_min_slack_window(
    counts: Mapping[int, int], lengths: Sequence[int], capacity: int
) -> Counter:
    """Select the longest item and the multiset of other items that minimizes a window's slack.

    ``lengths`` are the keys of ``counts`` in descending order. ``reachable`` is a subset-sum
    bitset: bit s is set if some of the items seen so far sum to s. Long items are tried first,
    which saves the short ones for the gaps that only they can fill.
    """
    longest = lengths[0]
    free_space = capacity - longest
    reachable = 1
    capacity_mask = (2 << free_space) - 1
    history = []
    for length in (length for length in lengths if length <= free_space):
        available = min(counts[length] - (length == longest), free_space // length)
        group_size = 1
        while available:
            # Binary splitting: groups of 1, 2, 4, ... items can represent any count.
            group_size = min(group_size, available)
            history.append((length, group_size, reachable))
            reachable |= (reachable << group_size * length) & capacity_mask
            available = available - group_size
            group_size = 2 * group_size
        if reachable >> free_space:
            break

    selected = Counter({longest: 1})
    total = reachable.bit_length() - 1
    for length, group_size, reachable_before in reversed(history):
        if not reachable_before >> total & 1:
            selected[length] += group_size
            total -= group_size * length
    return selected


def plan_windows(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[Placement]:
    """Build a packing plan for a histogram of item lengths from 1 to ``capacity``.

    The minimum-slack pattern is repeated until its items run out. Items whose best window exceeds
    ``max_slack`` are concatenated after all others and may cross window boundaries.
    """
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    placements, overflow, position = [], [], 0
    while remaining:
        pattern = find_min_slack_window(remaining, list(remaining), capacity)
        if (
            capacity - sum(length * count for length, count in pattern.items())
            > max_slack
        ):
            overflow.append((max(pattern), remaining.pop(max(pattern))))
            continue
        num_windows = min(
            remaining[length] // count for length, count in pattern.items()
        )
        offset = 0
        for length, count in pattern.items():
            rank = histogram[length] - remaining[length]
            placements.append(
                Placement(
                    length, rank, count * num_windows, position + offset, num_windows
                )
            )
            offset += count * length
            remaining[length] -= count * num_windows
            if not remaining[length]:
                del remaining[length]
        position += num_windows * capacity
    for length, count in overflow:
        placements.append(
            Placement(length, histogram[length] - count, count, position, 1)
        )
        position += count * length
    return placements
