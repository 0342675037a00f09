"""Re-Pair compression: encode an id sequence as a grammar whose rules expand to symbol pairs.

Based on Larsson and Moffat (1999). This variant replaces many pairs per pass, most frequent first,
so each pass takes only a few vectorized operations.
"""

from typing import NamedTuple

import numpy as np

from ratewright.llm.arrays import run_offsets, lengths_to_offsets
from ratewright.llm.tokenizing import TOKEN_ID_DTYPE

# Storing a rule and its length costs four symbols, so a rule must save more than four.
MIN_PAIR_COUNT = 5

# Each pass lowers the pair frequency threshold by this factor.
FREQUENCY_STEP = 8

# At the lowest threshold, stop once a pass removes less than this fraction of the symbols.
MIN_GAIN = 0.01

# Maximum number of distinct ids for 16-bit symbols. More would leave too few symbols for rules.
MAX_NARROW_TERMINALS = 3 << 14

# Number of symbols between stored offsets, which let decoding start near any position.
SAMPLE_STEP = 256


class Grammar(NamedTuple):
    """A compressed id sequence.

    Symbol s is the id ``terminals[s]`` if it is a terminal, otherwise rule ``s - len(terminals)``.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    samples: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the rules that overlap the range."""
        start_sample = int(np.searchsorted(self.samples, start, "right")) - 1
        stop_sample = int(np.searchsorted(self.samples, stop))
        symbols = self.symbols[
            start_sample * SAMPLE_STEP : stop_sample * SAMPLE_STEP
        ].astype(np.intp)
        offsets = lengths_to_offsets(self.lengths[symbols])[:-1] + (
            int(self.samples[start_sample]) - start
        )
        decoded = np.empty(stop - start, np.intp)
        needs_pruning = offsets[0] < 0 or offsets[-1] + self.lengths[symbols[-1]] > len(
            decoded
        )
        while len(symbols):
            if needs_pruning:
                in_range = (offsets < len(decoded)) & (
                    offsets + self.lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            # A nonterminal is a placeholder until its leftmost terminal overwrites it.
            decoded[np.maximum(offsets, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= len(self.terminals))
            rules = symbols[nonterminal_idx] - len(self.terminals)
            offsets = offsets[nonterminal_idx]
            symbols = np.concatenate(
                [self.left[rules], self.right[rules]], dtype=np.intp
            )
            offsets = np.concatenate(
                [offsets, offsets + self.lengths[symbols[: len(rules)]]]
            )
        return self.terminals[decoded]


def compress(ids: np.ndarray) -> Grammar:
    """Compress a non-empty id sequence into a grammar."""
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present).astype(TOKEN_ID_DTYPE)
    dtype = np.dtype("<u2" if len(terminals) <= MAX_NARROW_TERMINALS else "<u4")
    symbols = (np.cumsum(is_present) - 1).astype(dtype).take(ids)
    rules = np.zeros((0, 2), dtype)
    lengths = np.ones(len(terminals), TOKEN_ID_DTYPE)
    min_count = len(ids)
    while len(symbols) > MIN_PAIR_COUNT and (
        max_new_rules := np.iinfo(dtype).max + 1 - len(lengths)
    ):
        pairs = _adjacent_pairs(symbols)
        frequent_pairs, min_count = _select_frequent_pairs(
            pairs, min_count, max_new_rules
        )
        prev_length = len(symbols)
        symbols, new_rules = _replace(
            symbols, pairs, frequent_pairs, first_symbol=len(lengths)
        )
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=TOKEN_ID_DTYPE)]
        )
        if (
            min_count == MIN_PAIR_COUNT
            and prev_length - len(symbols) < MIN_GAIN * prev_length
        ):
            break
    samples = lengths_to_offsets(lengths.take(symbols))[:-1:SAMPLE_STEP]
    return Grammar(terminals, rules[:, 0], rules[:, 1], lengths, symbols, samples)


def _adjacent_pairs(symbols: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one double-width integer."""
    width = symbols.itemsize
    return np.ndarray(len(symbols) - 1, f"<u{2 * width}", symbols, strides=width).copy()


def _select_frequent_pairs(
    pairs: np.ndarray, prev_min_count: int, max_pairs: int
) -> tuple[np.ndarray, int]:
    """Return this pass's candidate pairs, by ascending frequency, and the count threshold used."""
    sorted_pairs = np.sort(pairs)
    offsets = run_offsets(sorted_pairs)
    counts = np.diff(offsets)
    min_count = max(
        MIN_PAIR_COUNT, min(prev_min_count, int(counts.max())) // FREQUENCY_STEP
    )
    selected = np.flatnonzero(counts >= min_count)
    selected = selected[np.argsort(counts[selected], kind="stable")][-max_pairs:]
    return sorted_pairs[offsets[selected]], min_count


def _replace(
    symbols: np.ndarray,
    pairs: np.ndarray,
    frequent_pairs: np.ndarray,
    first_symbol: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the updated symbols and the new rules.

    When pairs overlap, the more frequent one takes priority.
    """
    positions, ranks = _find_pair_occurrences(pairs, frequent_pairs)
    # All pairs in a run of one symbol tie, so use position parity to select every other one.
    priority = 2 * ranks + (positions & 1)
    overlaps = np.diff(positions) == 1
    next_is_higher = np.diff(priority) > 0
    drop_mask = np.zeros(len(positions), bool)
    drop_mask[:-1] = overlaps & next_is_higher
    drop_mask[1:] |= overlaps & ~next_is_higher
    selected = np.flatnonzero(~drop_mask)
    positions = positions[selected]
    ranks = ranks[selected]
    meets_min_count = (
        np.bincount(ranks, minlength=len(frequent_pairs)) >= MIN_PAIR_COUNT
    )
    to_replace = np.flatnonzero(meets_min_count[ranks])
    positions = positions[to_replace]
    symbols[positions] = (first_symbol - 1 + np.cumsum(meets_min_count))[
        ranks[to_replace]
    ]
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[positions + 1] = False
    return symbols.compress(keep_mask), frequent_pairs[meets_min_count].view(
        symbols.dtype
    ).reshape(-1, 2)


def _find_pair_occurrences(
    pairs: np.ndarray, frequent_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where frequent pairs occur and their indices in ``frequent_pairs``.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """
    pair_bits = 8 * pairs.itemsize
    hash_bits = len(frequent_pairs).bit_length() + 4
    golden_ratio = pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - pair_bits))
    hash_table = np.full(1 << hash_bits, -1, np.int32)
    hash_table[(frequent_pairs * golden_ratio) >> (pair_bits - hash_bits)] = np.arange(
        len(frequent_pairs)
    )
    ranks = hash_table.take((pairs * golden_ratio) >> (pair_bits - hash_bits))
    positions = np.flatnonzero(ranks >= 0)
    ranks = ranks[positions].astype(np.intp)
    exact_matches = np.flatnonzero(frequent_pairs[ranks] == pairs[positions])
    return positions[exact_matches], ranks[exact_matches]
