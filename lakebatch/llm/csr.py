"""Sparse matrices as rows of column numbers, and their product row by row."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Csr(NamedTuple):
    """Row ``i`` has entries in ``columns[starts[i]:starts[i + 1]]``, in ascending order; ``width`` columns in all."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def runs(cls, lengths: np.ndarray) -> Csr:
        """Each row covers the next ``lengths[i]`` columns."""
        starts = np.concatenate([[0], np.cumsum(lengths)])
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    @classmethod
    def labels(cls, columns: np.ndarray, width: int) -> Csr:
        """Each row has one entry."""
        return cls(np.arange(len(columns) + 1), columns, width)

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Csr(starts, self.rows()[order], len(self.starts) - 1)

    def times(self, other: Csr) -> Csr:
        """Where the product has entries: each row joins the rows of ``other`` that its columns name."""
        first = other.starts[self.columns]
        n = other.starts[self.columns + 1] - first
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        found = np.repeat(self.rows(), n) * other.width + other.columns[np.repeat(first, n) + place]
        found.sort(kind="stable")  # mostly in order already
        found = found[np.diff(found, prepend=-1) > 0]
        rows, columns = np.divmod(found, max(other.width, 1))
        return Csr(np.searchsorted(rows, np.arange(len(self.starts))), columns, other.width)
