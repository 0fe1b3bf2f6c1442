"""Keys that two similar sets are bound to share.

Sets of hashes that are similar enough differ in at most ``k`` elements. Split all possible
elements into more than ``k`` parts, and two such sets agree on a whole part. So each set emits
one key per non-empty part, made of everything it holds there: similar sets meet under a key,
while sets that merely share a passage almost never agree on a whole part.
"""

from __future__ import annotations

import math

import numpy as np

from wirelake.llm.grams import mix

_CLASS_GROWTH = 1.6
_PART_STEP = np.uint64(0xA24BAED4963EE407)
_KEY_BITS = np.uint64(48)


class PartKeys:
    """Keys for sets whose Jaccard similarity is at least ``similarity``.

    How many elements may differ depends on the sets' sizes, so keys are made per size class. A
    set near the top of its class emits keys for the next one too, to meet larger partners.

    With more parts, similar sets share more keys: ``spare`` is the share of parts beyond those
    needed. A set may then leave out some keys, as many as it is told, as long as it leaves out
    the most crowded ones: of the keys that two similar sets share, the least crowded stays.
    """

    def __init__(self, similarity: float, spare: float = 0.06):
        if not 0 < similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        self.similarity = similarity
        self.spare = spare
        self.edges = [1]

    def _edge(self, j: int) -> int:
        """Smallest set size of class ``j``."""
        growth = max(_CLASS_GROWTH, 1.01 / self.similarity)
        while len(self.edges) <= j:
            self.edges.append(math.ceil(self.edges[-1] * growth) + 1)
        return self.edges[j]

    def _differ(self, j: int) -> int:
        """Most elements in which two similar sets of class ``j`` or just below differ."""
        largest = self._edge(j + 1) - 1
        return math.floor((1 - self.similarity) / (1 + self.similarity) * 2 * largest + 1e-9)

    def __call__(self, elements: np.ndarray) -> tuple[np.ndarray, int]:
        """48-bit keys of one set of distinct hashes, and how many it may leave out.

        There are none if only an equal set can be similar.
        """
        size, j = len(elements), 0
        if not size:
            return np.zeros(0, np.int64), 0
        while self._edge(j + 1) <= size:
            j += 1
        classes = [j, j + 1] if size >= self.similarity * self._edge(j + 1) - 1e-9 else [j]
        found = [self._of_class(elements, c) for c in classes]
        return np.concatenate([keys for keys, _ in found]), min(spare for _, spare in found)

    def _of_class(self, elements: np.ndarray, j: int) -> tuple[np.ndarray, int]:
        differ = self._differ(j)
        if not differ:
            return np.zeros(0, np.int64), len(elements)
        parts = math.ceil((differ + 1) * (1 + self.spare)) + 2
        part = ((elements >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part, held = part[order], mix(elements[order])
        first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        part, held = part[first], np.add.reduceat(held, first)
        spare = max(0, len(part) - differ - 1)
        if len(part) <= differ:  # too few filled parts to be sure of a shared one: empty parts count as well
            full = np.zeros(parts, np.uint64)
            full[part] = held
            part, held = np.arange(parts), full
        keys = mix(held + (part.astype(np.uint64) + np.uint64(j << 32)) * _PART_STEP)
        return (keys >> (np.uint64(64) - _KEY_BITS)).astype(np.int64), spare
