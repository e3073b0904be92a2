"""Longest common subsequence (LCS) of two sequences, computed in linear space."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def find_lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending indices in ``left`` of one longest common subsequence with ``right``.

    The subsequence always includes the common prefix and suffix.
    """
    prefix_len, suffix_len = _common_affix_lengths(np.array(left), np.array(right))
    middle_range = range(prefix_len, len(left) - suffix_len)
    right_middle = right[prefix_len : len(right) - suffix_len]
    common = {left[i] for i in middle_range}.intersection(right_middle)
    indices = [i for i in middle_range if left[i] in common]
    left_items = [left[i] for i in indices]
    right_items = [item for item in right_middle if item in common]
    if left_items != right_items:
        indices = [
            indices[i]
            for i in _hirschberg(np.array(left_items), np.array(right_items), 0)
        ]
    return [*range(prefix_len), *indices, *range(middle_range.stop, len(left))]


def _hirschberg(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    """Yield LCS indices. The common prefix and suffix are matched directly, so only the middle takes quadratic time."""
    prefix_len, suffix_len = _common_affix_lengths(left, right)
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    start = offset + prefix_len
    yield from range(offset, start)
    if len(left) <= 1 or not len(right):
        yield from start + np.flatnonzero(np.isin(left, right))
    else:
        mid = len(left) // 2
        split = np.argmax(
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        yield from _hirschberg(left[:mid], right[:split], start)
        yield from _hirschberg(left[mid:], right[split:], start + mid)
    yield from range(start + len(left), start + len(left) + suffix_len)


def _common_affix_lengths(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Return the lengths of the common prefix and the non-overlapping common suffix."""

    def common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
        return int(np.argmax(np.append(a[: len(b)] != b[: len(a)], True)))

    prefix_len = common_prefix_length(left, right)
    return prefix_len, common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row
