"""Suffix array and permuted longest common prefix (LCP) construction for one shard of text.

Suffixes are sorted with the SA-IS induced sorting algorithm (Nong, Zhang and Chan, 2009). The
permuted LCP array is derived from irreducible LCP values (Kärkkäinen, Manzini and Puglisi, 2009).
"""

import numpy as np

from ratewright.llm.arrays import run_offsets, lengths_to_offsets, concat_ranges

INDEX_DTYPE = np.int32

MAX_WAVE_SIZE = 1 << 14

# A scan that stalls this many times in one bucket is in runs of a symbol, and induces them in bulk.
STOPS_FOR_RUNS = 3

# Approximate number of 8-byte words compared per step when computing common prefix lengths.
COMPARED_WORDS = 1 << 14


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte string's suffixes, in lexicographic suffix order."""
    text = np.zeros(len(data) + 1, INDEX_DTYPE)
    np.add(data, 1, out=text[:-1], dtype=INDEX_DTYPE)
    return _sort_suffixes(text, alphabet=257)[1:] if len(data) else text[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, in text order.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining (irreducible) positions are compared directly.
    """
    size = len(data)
    predecessors = np.empty(size, INDEX_DTYPE)
    predecessors[suffix_array[1:]], predecessors[suffix_array[:1]] = (
        suffix_array[:-1],
        size,
    )
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessors) == 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    prev_starts = predecessors[irreducible]
    lengths = _match_lengths(
        data, irreducible, prev_starts, size - np.maximum(irreducible, prev_starts)
    )
    return np.repeat(
        irreducible + lengths, np.diff(irreducible, append=size)
    ) - np.arange(size)


def _sort_suffixes(text: np.ndarray, alphabet: int) -> np.ndarray:
    """Sort the suffixes of a text that ends with a unique 0 sentinel."""
    runs = run_offsets(text)
    is_s_type = _classify_suffixes(text, runs)
    lms_positions = (
        np.flatnonzero(is_s_type[1:] > is_s_type[:-1]).astype(INDEX_DTYPE) + 1
    )
    counts = np.bincount((2 * text + is_s_type)[:-1], minlength=2 * alphabet)
    l_counts, s_counts = counts[::2], counts[1::2]
    # Map each suffix to the bucket of the suffix one position earlier, or -1 if that suffix is of
    # the other type. S-type suffixes are induced right to left, so their buckets are reversed.
    bucket_dtype = np.min_scalar_type(-alphabet)
    l_buckets = np.roll(((text + 1) * ~is_s_type - 1).astype(bucket_dtype), 1)
    s_buckets = np.roll(((alphabet - text) * is_s_type - 1).astype(bucket_dtype), 1)
    s_buckets[0] = -1

    def induce_from(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        l_suffixes = _induced_sort(l_buckets, l_counts, seeds, text.take(seeds), runs)
        seeds = l_suffixes.compress(s_buckets.take(l_suffixes) >= 0)[::-1]
        seed_buckets = alphabet - 1 - text.take(seeds)
        return (
            l_suffixes,
            _induced_sort(s_buckets, s_counts[::-1], seeds, seed_buckets, runs)[::-1],
        )

    _, s_suffixes = induce_from(
        lms_positions.take(_stable_argsort(text.take(lms_positions)))
    )
    sorted_lms = np.concatenate(
        [lms_positions[-1:], s_suffixes.compress(l_buckets.take(s_suffixes) >= 0)]
    )
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if (n_distinct := int(ranks.max()) + 1) < len(ranks):
        sorted_lms = lms_positions.take(_sort_suffixes(ranks, n_distinct))
    l_suffixes, s_suffixes = induce_from(sorted_lms)
    suffix_array = np.full(len(text), len(text) - 1, INDEX_DTYPE)
    starts = 1 + lengths_to_offsets(counts)
    suffix_array[concat_ranges(starts[:-1:2], l_counts)] = l_suffixes
    suffix_array[concat_ranges(starts[1::2], s_counts)] = s_suffixes
    return suffix_array


def _classify_suffixes(text: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run takes the type of its last position."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    in_run = np.flatnonzero(text[:-1] == text[1:])
    is_s_type[in_run] = is_s_type[runs[runs.searchsorted(in_run, "right")] - 1]
    return is_s_type


def _induced_sort(
    buckets: np.ndarray,
    counts: np.ndarray,
    seeds: np.ndarray,
    seed_buckets: np.ndarray,
    runs: np.ndarray,
) -> np.ndarray:
    """Induce the sorted suffixes of one type from the sorted ``seeds`` of the other type.

    A single scan over all buckets places each suffix's predecessor at the head of its bucket. All
    entries before the next empty slot are final, so they are processed as one batch (a wave).
    """
    offsets = lengths_to_offsets(counts)
    queue = np.full(offsets[-1] + len(seeds), -1, INDEX_DTYPE)
    queue[offsets[1:].take(seed_buckets) + np.arange(len(seeds))] = seeds
    starts = (
        offsets + lengths_to_offsets(np.bincount(seed_buckets, minlength=len(counts)))
    )[:-1]
    is_induced = queue < 0
    heads = starts.copy()
    buckets = buckets.copy()
    cursor = 0
    lookahead = MAX_WAVE_SIZE
    stalled_bucket = None
    n_stalls = 0
    while cursor < len(queue):
        wave = queue[cursor : cursor + lookahead]
        if is_truncated := wave[first_empty := int(wave.argmin())] < 0:
            wave = wave[:first_empty]
        cursor = cursor + len(wave)
        lookahead = min(MAX_WAVE_SIZE, 4 * len(wave) + 1024)
        _place_predecessors(wave, buckets.take(wave), queue, heads)
        if is_truncated:
            bucket = int(starts.searchsorted(cursor, "right")) - 1
            stalled_bucket, n_stalls = bucket, (
                n_stalls + 1 if bucket == stalled_bucket else 1
            )
            if n_stalls == STOPS_FOR_RUNS:
                remaining = _induce_remaining_runs(queue[cursor : heads[bucket]], runs)
                (
                    queue[heads[bucket] : heads[bucket] + len(remaining)],
                    buckets[remaining + 1],
                ) = (remaining, -1)
    return queue.compress(is_induced)


def _place_predecessors(
    wave: np.ndarray, target_buckets: np.ndarray, queue: np.ndarray, heads: np.ndarray
) -> None:
    """Append predecessors to their ``target_buckets``, preserving wave order within each bucket."""
    (valid_idx,) = (target_buckets >= 0).nonzero()
    keys = np.left_shift(target_buckets.take(valid_idx), 32, dtype=np.int64) | valid_idx
    keys.sort()
    group_offsets = run_offsets(keys >> 32)
    starts = group_offsets[:-1]
    ends = group_offsets[1:]
    bucket_ids = keys.take(starts) >> 32
    shifts = heads.take(bucket_ids) - starts
    queue[shifts.repeat(ends - starts) + np.arange(len(keys))] = (
        wave.take(keys & 0xFFFFFFFF) - 1
    )
    heads[bucket_ids] = shifts + ends


def _induce_remaining_runs(pending: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Return all suffixes that ``pending`` will induce into the current bucket, in scan order."""
    depths = pending - runs[runs.searchsorted(pending, "right") - 1]
    steps = concat_ranges(1, depths)
    return (np.repeat(pending, depths) - steps).take(_stable_argsort(steps))


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS (leftmost S-type) substring, in text order."""
    by_position = np.empty(len(text), INDEX_DTYPE)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position.take(sorted_lms)
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    matched = _match_lengths(
        text, sorted_lms[same_length], sorted_lms[same_length + 1], lengths[same_length]
    )
    is_new = np.ones(len(sorted_lms), bool)
    is_new[same_length + 1] = matched < lengths[same_length]
    by_position[sorted_lms] = np.cumsum(is_new) - 1
    return by_position.take(lms_positions)


def _match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of positions, capped at the pair's limit."""
    width = text.itemsize
    padded = np.concatenate([text.view(np.uint8), np.zeros(8, np.uint8)])
    words = np.ndarray(len(text) + 1, "<u8", padded, strides=width).copy()
    # Most pairs are resolved by comparing their first 8-byte word.
    lengths = _count_matching_symbols(
        words.take(left) ^ words.take(right), width
    ).astype(np.int64)
    n_compared = symbols_per_word = 8 // width
    pending = np.flatnonzero((lengths == n_compared) & (limits > n_compared))
    while len(pending):
        offsets = n_compared + symbols_per_word * np.arange(
            1 + min(COMPARED_WORDS // len(pending), n_compared)
        )
        left_idx, right_idx = (
            starts[pending, None] + offsets for starts in (left, right)
        )
        diffs = words.take(left_idx, mode="clip") ^ words.take(right_idx, mode="clip")
        word_idx = (diffs != 0).argmax(axis=1)
        diff = diffs[np.arange(len(word_idx)), word_idx]
        n_compared = int(offsets[-1]) + symbols_per_word
        matched = np.where(
            diff, offsets[word_idx] + _count_matching_symbols(diff, width), n_compared
        )
        lengths[pending] = matched
        pending = pending[(matched == n_compared) & (limits[pending] > n_compared)]
    return np.minimum(lengths, limits)


def _count_matching_symbols(diffs: np.ndarray, width: int) -> np.ndarray:
    """Count the ``width``-byte symbols below the lowest set bit of each XORed word."""
    return np.bitwise_count((diffs - 1) & ~diffs) // (8 * width)
