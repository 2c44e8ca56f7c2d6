"""Alignment of two tokenizations of the same bytes by merge-path partitioning (Odeh et al., 2012).

Merging the token end offsets of A and B traces a monotonic path through the A-by-B token grid, where each cell on the
path is an overlap of two tokens. A binary search along a diagonal finds its intersection with the path without running
the merge. The path can therefore be split into independent partitions of equal length, which are processed together
with one vectorized operation per step.
"""

from typing import NamedTuple

import numpy as np

# Number of end offsets merged by each partition.
STEPS_PER_PARTITION = 32


class Overlaps(NamedTuple):
    """Overlapping token pairs, their shared byte counts, and whether both tokens end at the same offset.

    Each array has one row per partition and one column per step. The shared byte count is zero for the step after two
    tokens end together and for steps past the last token.
    """

    a_tokens: np.ndarray
    b_tokens: np.ndarray
    shared_bytes: np.ndarray
    closing: np.ndarray


class Groups(NamedTuple):
    """Counts of A tokens, B tokens and bytes for each span between shared token boundaries."""

    a_counts: np.ndarray
    b_counts: np.ndarray
    byte_counts: np.ndarray


def align_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, steps: int = STEPS_PER_PARTITION
) -> Groups:
    """Return the alignment groups for two increasing arrays of token end offsets with the same final offset."""
    return merge_overlaps(compute_partition_overlaps(a_ends, b_ends, steps))


def find_diagonal_intersections(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal ``d``, count how many of the first ``d`` merged offsets come from A. A sorts first on ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while (active := np.flatnonzero(low < high)).size:
        middle = (low[active] + high[active]) // 2
        is_before = a_ends[middle] <= b_ends[diagonals[active] - middle - 1]
        low[active[is_before]] = middle[is_before] + 1
        high[active[~is_before]] = middle[~is_before]
    return low


def compute_partition_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, steps: int
) -> Overlaps:
    """Split the merge into partitions of ``steps`` end offsets and compute the overlaps in each."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), steps)
    total_bytes = a_ends.max(initial=0)
    a_token = find_diagonal_intersections(a_ends, b_ends, diagonals)
    b_token = diagonals - a_token
    offset = np.maximum(np.append(0, a_ends)[a_token], np.append(0, b_ends)[b_token])
    # Append a different sentinel to each side so that they never tie past the last token.
    a_ends = np.append(a_ends, total_bytes + 1)
    b_ends = np.append(b_ends, total_bytes + 2)
    step_overlaps = []
    for _ in range(steps):
        a_end = a_ends.take(a_token, mode="clip")
        b_end = b_ends.take(b_token, mode="clip")
        next_offset = np.minimum(np.minimum(a_end, b_end), total_bytes)
        is_a_next = a_end <= b_end
        step_overlaps.append((a_token, b_token, next_offset - offset, a_end == b_end))
        a_token = a_token + is_a_next
        b_token = b_token + ~is_a_next
        offset = next_offset
    return Overlaps(*(np.stack(column).T for column in zip(*step_overlaps)))


def merge_overlaps(overlaps: Overlaps) -> Groups:
    """Merge the overlaps into alignment groups.

    A group can span partitions: it starts after one partition's last closing overlap, includes any partitions without
    a closing overlap, and ends at the first closing overlap of a later partition.
    """
    closing_mask = np.ascontiguousarray(overlaps.closing)
    local_offsets = overlaps.shared_bytes.cumsum(axis=1)
    partition_offsets = local_offsets[:, -1:].cumsum(axis=0) - local_offsets[:, -1:]
    group_ends = (
        overlaps.a_tokens[closing_mask] + 1,
        overlaps.b_tokens[closing_mask] + 1,
        (partition_offsets + local_offsets)[closing_mask],
    )
    return Groups(*(np.diff(ends, prepend=0) for ends in group_ends))
