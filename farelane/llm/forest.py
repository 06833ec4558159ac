"""Union-find over the rows of one task, on whole arrays of links."""

from __future__ import annotations

import numpy as np


class Forest:
    """Groups of linked rows; a group's root is its lowest row."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        found = self.parent[rows]
        while True:
            above = self.parent[found]
            if np.array_equal(above, found):
                self.parent[rows] = found
                return found
            found = above

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))

    def groups(self) -> np.ndarray:
        return self.roots(np.arange(len(self.parent)))
