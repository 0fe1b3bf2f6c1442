"""Word and word n-gram hashes of Arrow text columns, computed on whole batches at once.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return; A-Z count as a-z. Every word gets a 64-bit hash read off one running sum over
the bytes of a slice of texts, so no Python string is built per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)

_GAP = np.zeros(256, bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUE[65:91] = _VALUE[97:123]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


class TextSlice:
    """Some consecutive texts of a batch: their UTF-8 bytes and where each text begins."""

    def __init__(self, row: int, data: np.ndarray, bounds: np.ndarray):
        self.row = row
        self.data = data
        self.bounds = bounds
        fresh = np.zeros(len(data) + 1, bool)
        fresh[bounds] = True
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = _GAP[data]
        inside = ~gap[1:-1]
        self.starts = np.flatnonzero(inside & (gap[:-2] | fresh[:-1]))
        self.ends = np.flatnonzero(inside & (gap[2:] | fresh[1:])) + 1
        self.first = np.searchsorted(self.starts, bounds)
        up, self._down = _scales(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * up[:-1], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span ``starts[i]:ends[i]``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def words(self) -> np.ndarray:
        """Hash of every word; those of text ``i`` are at ``first[i]:first[i + 1]``."""
        return self.spans(self.starts, self.ends)


def text_slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of about ``max_bytes`` (one text may be longer); null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield TextSlice(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words.

    A text of fewer words has one run, all of its words; a text without words or null has none.
    """
    steps = np.multiply.accumulate(np.full(size, _STEP, np.uint64))
    for part in text_slices(texts):
        words = part.words()
        count = max(0, len(words) - size + 1)
        runs = np.zeros(count, np.uint64)
        for i in range(size):
            runs += words[i : i + count] * steps[i]
        runs = mix(runs)
        for a, b in zip(part.first[:-1].tolist(), part.first[1:].tolist(), strict=True):
            if b - a >= size:
                found = np.sort(runs[a : b - size + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                total = (words[a:b] * steps[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([total], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
