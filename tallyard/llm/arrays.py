"""Small NumPy routines that several operators use inside their tasks."""

from __future__ import annotations

import numpy as np


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The members of the ranges ``[start, start + size)``, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - ends + sizes, sizes
    )


def find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal neighbours in a non-empty array starts, and where it stops."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    bounds = np.concatenate(([0], changes, [len(values)]))
    return bounds[:-1], bounds[1:]


class UnionFind:
    """Union-find over ``range(size)``, which reduces any number of links to fewer than ``size``."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Connect each ``a[i]`` with ``b[i]``."""
        while (apart := self.root[a] != self.root[b]).any():
            a, b = self.root[a[apart]], self.root[b[apart]]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while ((above := self.root[self.root]) != self.root).any():
                self.root = above

    def edges(self, names: np.ndarray) -> dict[str, np.ndarray]:
        """Columns ``a`` and ``b`` of named edges that connect exactly what has been linked."""
        members = np.flatnonzero(self.root != np.arange(len(self.root)))
        return {"a": names[members], "b": names[self.root[members]]}
