"""Minimizer selection: sample anchor positions so that identical windows share an anchor."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ratewright.llm.arrays import run_offsets, mix64

# Number of windows per chunk, sized to keep the working set in the CPU cache.
CHUNK_WINDOWS = 1 << 15
POSITION_MASK = np.uint64(2 * CHUNK_WINDOWS - 1)


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor. ``lead`` is its byte offset in the run's first window."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor_hash: np.ndarray


@dataclass(frozen=True)
class AnchorSelector:
    """Selects each window's anchor: the ``anchor_bytes``-long substring with the minimum hash."""

    window_bytes: int

    @property
    def choices(self) -> int:
        """Candidates per window. More give fewer but shorter anchors, with more chance matches."""
        return max(1, min(255, self.window_bytes * 2 // 3))

    @property
    def anchor_bytes(self) -> int:
        return self.window_bytes - self.choices + 1

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Return anchor runs that cover every window of the input texts exactly once."""
        empty = np.zeros((len(AnchorRuns._fields), 0), np.int64)
        return AnchorRuns(
            *map(np.concatenate, zip(empty, *self._by_chunk(data, offsets)))
        )

    def _by_chunk(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[AnchorRuns]:
        for base in range(0, len(data) - self.window_bytes + 1, CHUNK_WINDOWS):
            chunk = data[base : base + CHUNK_WINDOWS + self.window_bytes - 1]
            hashes = _substring_hashes(chunk, self.anchor_bytes)
            minimizers = _sliding_argmin(hashes, self.choices)
            text_starts = offsets[
                slice(*np.searchsorted(offsets, [base, base + len(minimizers)]))
            ]
            bounds = np.union1d(run_offsets(minimizers), text_starts - base) + base
            rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
            counts = (
                np.minimum(bounds[1:], offsets[rows + 1] - self.window_bytes + 1)
                - bounds[:-1]
            )
            is_valid = counts > 0
            rows = rows[is_valid]
            starts = bounds[:-1][is_valid]
            anchor_pos = minimizers[starts - base]
            lead = anchor_pos - (starts - base)
            keys = mix64(hashes[anchor_pos]).view(np.int64)
            yield AnchorRuns(rows, starts - offsets[rows], counts[is_valid], lead, keys)


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to ``width``, at most doubling it each step."""
    span = 1
    while shift := min(span, width - span):
        yield shift
        span += shift


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = mix64(np.arange(1, 257, dtype=np.uint64)).take(data)
    multipliers = mix64(np.arange(300, 364, dtype=np.uint64)) | 1
    for shift, multiplier in zip(_doubling_shifts(width), multipliers):
        combined = hashes[:-shift] * multiplier
        combined ^= hashes[shift:]
        hashes = combined
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes, ignoring their low bits."""
    keys = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(width):
        keys = np.minimum(keys[:-shift], keys[shift:])
    return (keys & POSITION_MASK).view(np.int64)
