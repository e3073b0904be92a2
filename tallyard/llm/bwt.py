"""Find repeated byte windows in a shard using its Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths are computed from the BWT alone, shortest first, as in Beller, Gog,
Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler
transform" (2013). The search stops at the window length, so long repeats cost nothing extra.
"""

from __future__ import annotations

import numpy as np

from tallyard.llm.arrays import find_run_bounds, concat_ranges

# Two ranks and a position must fit into one 64-bit sort key.
MAX_SHARD_BYTES = 2**21


def find_repeated_windows(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions whose window of ``length`` bytes occurs at least twice.

    ``weights`` is the number of occurrences each position represents, or 0 where no window starts.
    """
    suffix_array = build_suffix_array(data, length)
    lcp = build_lcp_array(data[suffix_array - 1], length)
    starts = np.flatnonzero(lcp < length)
    occurrences = np.add.reduceat(weights[suffix_array], starts)
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = np.repeat(
        occurrences > 1, np.diff(starts, append=len(data))
    )
    return is_repeated & (weights > 0)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the cyclic suffix array of a byte array, sorted by at least the first ``depth`` bytes.

    The order of ties beyond that depth does not affect backward extension of strings up to that length.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds {MAX_SHARD_BYTES} bytes at most")
    position_bits = (size - 1).bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = data.astype(np.uint64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -step * sorted_depth)
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffix_array = (keys & (2**position_bits - 1)).view(np.int64)
        sorted_depth = sorted_depth * ranks_per_key
        if sorted_depth >= depth:
            return suffix_array
        starts, stops = find_run_bounds(keys >> position_bits)
        ranks[suffix_array] = np.repeat(positions[: len(starts)], stops - starts)
        rank_bits = max((len(starts) - 1).bit_length(), 8)


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Iteration n processes intervals of suffixes that share their first n + 1 bytes. An interval end
    not seen in an earlier iteration has an LCP of n. Only those intervals are extended backwards,
    by every byte that precedes one of their suffixes.
    """
    size = len(bwt)
    sort_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[sort_order] = np.arange(size)
    starts, stops = find_run_bounds(bwt[sort_order])

    # For each row, find the previous and next rows with the same BWT byte.
    prev_row = np.roll(sort_order, 1)
    next_row = np.roll(sort_order, -1)
    prev_row[starts], next_row[stops - 1] = -1, size
    prev_row = prev_row[lf_mapping]
    next_row = next_row[lf_mapping]

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    for prefix_length in range(max_lcp):
        unseen = lcp[stops] == max_lcp
        starts, stops = starts[unseen], stops[unseen]
        if not len(stops):
            break
        lcp[stops] = prefix_length
        sizes = stops - starts
        rows = concat_ranges(starts, sizes)
        # The extended intervals are disjoint, so their starts and stops can be sorted independently.
        starts = np.sort(lf_mapping[rows[prev_row[rows] < np.repeat(starts, sizes)]])
        stops = np.sort(lf_mapping[rows[next_row[rows] >= np.repeat(stops, sizes)]]) + 1
    return lcp[:size]
