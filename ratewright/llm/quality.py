"""Filter out text whose compression ratio is too low or too high for prose.

Repetitive and templated text compresses far better than prose, and encoded or random data far
worse. The expected ratio depends on length, since a compressor needs some input to learn from. A
document-level ratio can mask low-quality sections, so chunks are measured as well.

General thresholds must accept any prose. A single corpus is more uniform, so document-level
thresholds are tightened to its distribution at each length. Sparse length bins are pooled with
their neighbours, and thresholds beyond the outermost pools are extrapolated along the general ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ratewright.functions.sql import case_when_label, case_when
from ratewright.llm import arrays, words
from ratewright.llm.frames import Columns, map_texts, materialize
from ratewright.operators.frames import derive, summarize

# Characters that are common in markup and spam and rare in prose.
SYMBOLS = b"#*$%&|<>"

WINDOW_WORDS = 3

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_bytes long, ratio double, repetitive_share double, incompressible_share double, family long"
)

# Lengths are binned on a log2 scale. Bins are pooled until they hold MIN_BIN_DOCUMENTS documents,
# and a pool is never stricter than the median of the pools within NEIGHBOUR_BINS steps of it.
BINS_PER_DOUBLING = 2
MIN_BIN_DOCUMENTS = 20
NEIGHBOUR_BINS = 2

# Minimum interquartile range (IQR), as a fraction of the upper quartile.
MIN_SPREAD = 0.025

# Upper bound on the size of a Spark string.
MAX_BYTES = 2**31


class RatioBand(NamedTuple):
    """The allowed ratio range at one length. Bounds between bands are linear in log length."""

    n_bytes: float
    least: float
    most: float


class _RatioHistogram(NamedTuple):
    """Counts of near-duplicate families per ratio in ``values``, for one length bin."""

    n_bytes: float
    values: np.ndarray
    counts: np.ndarray

    def quartiles(self) -> np.ndarray:
        """Return the lower quartile, median and upper quartile."""
        order = self.values.argsort()
        cum_counts = self.counts[order].cumsum()
        ranks = np.column_stack(
            [cum_counts - self.counts[order], cum_counts - 1]
        ).ravel()
        return np.interp(
            ranks[-1] * np.arange(1, 4) / 4, ranks, self.values[order].repeat(2)
        )


@dataclass(frozen=True)
class QualityRules:
    """Text quality thresholds. The default bands suit alphabetic prose at zstd level 3."""

    bands: Sequence[RatioBand] = (
        RatioBand(1, 0.70, 16.0),
        RatioBand(64, 0.55, 1.25),
        RatioBand(256, 0.36, 0.88),
        RatioBand(1024, 0.28, 0.70),
        RatioBand(4096, 0.23, 0.62),
        RatioBand(65536, 0.18, 0.56),
        RatioBand(2**31, 0.15, 0.56),
    )
    chunk: RatioBand = RatioBand(1024, 0.28, 0.70)
    most_bad_chunk_share: float = 0.3
    # Tukey fences for the corpus-specific bands, in IQRs below Q1 and above Q3. Names and numbers
    # raise the ratio of good text, so the upper fence is wider. None disables these bands.
    fences: tuple[float, float] | None = (2.5, 5.0)
    level: int = 3
    least_words: int = 50
    most_repeat_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``base_failed``, ``kept`` and rejection ``reason``.

    Metrics follow ``METRICS_SCHEMA``. Words are split on ASCII whitespace. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by
    trigrams that repeat within the text. ``base_failed`` flags too few words or too many repeated
    words. ``ratio`` is compressed size divided by uncompressed size, and the two share columns are
    the fractions of chunks below and above the chunk band.

    Null or empty text has zero counts and is rejected as too short. Texts are never truncated, and
    ratio bounds are inclusive. Every row gets a result regardless of its id, and identical texts get
    identical results. Empty input returns no rows. Other columns are ignored.
    """
    too_short = f"n_words < {rules.least_words}"
    too_many_repeats = f"100 * n_repeat_words > {rules.most_repeat_percent} * n_words"
    bad_chunks = (
        f"repetitive_share + incompressible_share > {rules.most_bad_chunk_share}"
    )
    reject_conditions = {
        "too_short": too_short,
        "repeated_words": too_many_repeats,
        **_out_of_band_conditions(rules.bands),
        "repetitive_chunks": f"{bad_chunks} AND repetitive_share >= incompressible_share",
        "incompressible_chunks": bad_chunks,
    }
    df = derive(
        map_texts(docs, partial(_compute_metrics, rules=rules), METRICS_SCHEMA),
        base_failed=f"{too_short} OR {too_many_repeats}",
        reason=case_when_label(reject_conditions),
    )
    if rules.fences:
        df = materialize(df)
        corpus_bands = fit_corpus_bands(
            df.where("reason IS NULL"), *rules.fences, rules.bands
        )
        df = derive(
            df,
            reason=f"coalesce(reason, {case_when_label(_out_of_band_conditions(corpus_bands))})",
        )
    return derive(df, kept="reason IS NULL")


def fit_corpus_bands(
    metrics: DataFrame,
    lower_fence: float,
    upper_fence: float,
    general_bands: Sequence[RatioBand] = QualityRules.bands,
) -> list[RatioBand]:
    """Fit bands for all lengths from the ``ratio`` quartiles in each ``n_bytes`` bin.

    Ratios are rounded to three decimals, so a bin's histogram stays small at any row count. Each
    near-duplicate ``family`` counts once, so heavy duplication cannot skew the baseline. Returns no
    bands if the corpus is too small to fill a single pool.
    """
    binned = derive(metrics, length_class=f"rint({BINS_PER_DOUBLING} * log2(n_bytes))")
    midrange = "rint((min(ratio) + max(ratio)) / 2 * 1000) / 1000"
    families = summarize(binned, ["length_class", "family"], ratio=midrange)
    table = (
        summarize(families, ["length_class", "ratio"], size="count(*)")
        .dropna()
        .toArrow()
    )
    bin_ids, values, counts = (
        table[name].to_numpy() for name in ("length_class", "ratio", "size")
    )
    bins = [
        _RatioHistogram(
            2 ** (n / BINS_PER_DOUBLING), values[bin_ids == n], counts[bin_ids == n]
        )
        for n in np.unique(bin_ids).tolist()
    ]
    if not _has_enough_documents(bins):
        return []
    lengths, lower, upper = np.transpose(
        _fit_pooled_bands(bins, lower_fence, upper_fence, general_bands)
    )
    lower = np.minimum(lower, _rolling_medians(lower))
    upper = np.maximum(upper, _rolling_medians(upper))
    bands = list(map(RatioBand, lengths.tolist(), lower.tolist(), upper.tolist()))
    knots = sorted({1, MAX_BYTES, *(band.n_bytes for band in general_bands)})
    shorter = [
        _extrapolate_band(bands[0], n, general_bands)
        for n in knots
        if n < bands[0].n_bytes
    ]
    longer = [
        _extrapolate_band(bands[-1], n, general_bands)
        for n in knots
        if n > bands[-1].n_bytes
    ]
    return [*shorter, *bands, *longer]


def _fit_pooled_bands(
    bins: Sequence[_RatioHistogram],
    lower_fence: float,
    upper_fence: float,
    general_bands: Sequence[RatioBand],
) -> list[RatioBand]:
    """Fit one band per pool of adjacent bins, working outwards from the most populated bin."""

    def fit_band(pool: Sequence[_RatioHistogram]) -> RatioBand:
        hist = _merge_histograms(pool)
        q1, _, q3 = hist.quartiles()
        iqr = max(q3 - q1, MIN_SPREAD * q3)
        return RatioBand(hist.n_bytes, q1 - lower_fence * iqr, q3 + upper_fence * iqr)

    modal_length = max(bins, key=lambda hist: hist.counts.sum()).n_bytes
    sorted_bins = _sort_by_length_distance(bins, modal_length)
    first_pool = _find_first_pool(sorted_bins)
    bands = [fit_band(first_pool)]
    used_bins = list(first_pool)
    for is_longer in (False, True):
        prev_band, pool = bands[0], []
        for hist in (
            h
            for h in sorted_bins[len(first_pool) :]
            if (h.n_bytes > modal_length) == is_longer
        ):
            inliers = _remove_outliers(
                hist, _extrapolate_band(prev_band, hist.n_bytes, general_bands)
            )
            if inliers.counts.size:
                pool.append(inliers)
                used_bins.append(inliers)
            if _has_enough_documents(pool):
                prev_band, pool = fit_band(pool), []
                bands.append(prev_band)
        if pool:
            # The outermost bins are too sparse to fill a pool, so reuse their nearest neighbours.
            bands.append(
                fit_band(
                    _find_first_pool(
                        _sort_by_length_distance(used_bins, pool[-1].n_bytes)
                    )
                )
            )
    return sorted({band.n_bytes: band for band in bands}.values())


def _sort_by_length_distance(
    bins: Sequence[_RatioHistogram], n_bytes: float
) -> list[_RatioHistogram]:
    return sorted(bins, key=lambda hist: abs(math.log(hist.n_bytes / n_bytes)))


def _has_enough_documents(pool: Sequence[_RatioHistogram]) -> bool:
    return sum(hist.counts.sum() for hist in pool) >= MIN_BIN_DOCUMENTS


def _find_first_pool(bins: Sequence[_RatioHistogram]) -> Sequence[_RatioHistogram]:
    return next(
        filter(_has_enough_documents, (bins[: n + 1] for n in range(len(bins))))
    )


def _merge_histograms(pool: Sequence[_RatioHistogram]) -> _RatioHistogram:
    """Merge bins, shifting ratios to the mean log length along the trend of the bin medians."""
    if len(pool) == 1:
        return pool[0]
    lengths, values, counts = zip(*pool)
    log_lengths = np.log2(lengths)
    sizes = list(map(np.sum, counts))
    slope, _ = np.polyfit(
        log_lengths, [hist.quartiles()[1] for hist in pool], 1, w=np.sqrt(sizes)
    )
    mean_log_length = np.average(log_lengths, weights=sizes)
    detrended = list(map(np.add, values, slope * (mean_log_length - log_lengths)))
    return _RatioHistogram(
        2**mean_log_length, np.concatenate(detrended), np.concatenate(counts)
    )


def _remove_outliers(hist: _RatioHistogram, expected: RatioBand) -> _RatioHistogram:
    """Drop ratios outside the ``expected`` band from a sparse or contaminated bin.

    Padding lengthens text, so low-quality documents cluster in the outer bins and must not set their
    baseline. A bin is contaminated if its median is within the band but a quartile is not.
    """

    def is_in_band(values: np.ndarray) -> np.ndarray:
        return (expected.least <= values) & (values <= expected.most)

    q1_in_band, median_in_band, q3_in_band = is_in_band(hist.quartiles())
    if _has_enough_documents([hist]) and (
        (q1_in_band and q3_in_band) or not median_in_band
    ):
        return hist
    is_inlier = is_in_band(hist.values)
    return _RatioHistogram(hist.n_bytes, hist.values[is_inlier], hist.counts[is_inlier])


def _extrapolate_band(
    band: RatioBand, n_bytes: float, general_bands: Sequence[RatioBand]
) -> RatioBand:
    """Extrapolate ``band`` to ``n_bytes``. Each bound follows the more permissive general slope."""
    low, high = sorted([band.n_bytes, n_bytes])
    knots = [
        low,
        *(knot.n_bytes for knot in general_bands if low < knot.n_bytes < high),
        high,
    ]
    deltas = np.diff(
        _interpolate_limits(
            general_bands, knots if n_bytes > band.n_bytes else knots[::-1]
        )
    )
    lower_shift, upper_shift = np.sort(deltas, axis=0).sum(axis=1).tolist()
    return RatioBand(n_bytes, band.least + lower_shift, band.most + upper_shift)


def _interpolate_limits(
    bands: Sequence[RatioBand], lengths: Sequence[float]
) -> np.ndarray:
    """Interpolate lower and upper bounds at ``lengths``, holding them constant beyond the bands."""
    knots, *bounds = np.transpose(bands or [RatioBand(1, 0, 0)])
    return np.array(
        [np.interp(np.log(lengths), np.log(knots), bound) for bound in bounds]
    )


def _rolling_medians(values: np.ndarray) -> list[float]:
    radius = NEIGHBOUR_BINS
    return [
        np.median(values[max(0, n - radius) : n + radius + 1])
        for n in range(len(values))
    ]


def _out_of_band_conditions(bands: Sequence[RatioBand]) -> dict[str, str]:
    """Build SQL predicates for ratios below and above the bands.

    Neither predicate matches lengths outside the range the bands cover.
    """

    def build_bound_expr(field: str) -> str:
        cases = {}
        for left, right in pairwise(bands):
            start = getattr(left, field)
            end = getattr(right, field)
            slope = (end - start) / math.log(right.n_bytes / left.n_bytes)
            value = f"{start}D + {slope}D * ln(n_bytes / {left.n_bytes}D)"
            cases[value] = f"n_bytes BETWEEN {left.n_bytes}D AND {right.n_bytes}D"
        return case_when(cases)

    return {
        "repetitive": f"ratio < {build_bound_expr('least')}",
        "incompressible": f"ratio > {build_bound_expr('most')}",
    }


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> Columns:
    word_bytes, word_offsets, n_words = arrays.split_on_whitespace(texts)
    is_char_start = (word_bytes & 0xC0) != 0x80
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": n_words,
        "word_chars": arrays.segment_sums(
            is_char_start, word_offsets[arrays.lengths_to_offsets(n_words)]
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": list(map(_count_duplicate_lines, raw_texts)),
        "n_repeat_words": _count_repeated_words(
            arrays.pack(word_bytes, word_offsets), n_words
        ),
        "family": words.split(texts).families(len(texts)),
        **_compute_compression_metrics(texts, rules),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(flat_words: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-grams are dictionary-encoded one word at a time, so only identical n-grams within the same text
    share an id.
    """
    offsets = arrays.lengths_to_offsets(n_words)
    n_ngrams = np.maximum(n_words - WINDOW_WORDS + 1, 0)
    word_ids = flat_words.dictionary_encode().indices.to_numpy()
    starts = arrays.concat_ranges(offsets[:-1], n_ngrams)
    ngram_ids = arrays.parent_indices(n_ngrams)
    for step in range(WINDOW_WORDS):
        prefix_keys = (
            ngram_ids.astype(np.int64) * len(word_ids) + word_ids[starts + step]
        )
        ngram_ids = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[repeat_starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return arrays.segment_sums(is_covered, offsets)


def _compute_compression_metrics(texts: pa.Array, rules: QualityRules) -> Columns:
    data, offsets = arrays.unpack(texts)
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    view = memoryview(data)
    lengths = np.diff(offsets)
    chunk_size = int(rules.chunk.n_bytes)
    compressed_sizes = np.array(
        [len(compress(view[start:end])) for start, end in pairwise(offsets.tolist())]
    )

    # Shift the last chunk back so it is full length. Texts of at most chunk_size have no chunks.
    n_chunks = np.where(lengths > chunk_size, -(-lengths // chunk_size), 0)
    doc_idx = arrays.parent_indices(n_chunks)
    chunk_offsets = arrays.lengths_to_offsets(n_chunks)
    starts = np.minimum(
        offsets[doc_idx] + chunk_size * arrays.concat_ranges(0, n_chunks),
        offsets[doc_idx + 1] - chunk_size,
    )
    compressed_chunk_sizes = np.array(
        [len(compress(view[start : start + chunk_size])) for start in starts.tolist()]
    )

    def compute_chunk_share(mask: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(mask, chunk_offsets) / np.maximum(n_chunks, 1)

    return {
        "n_bytes": lengths,
        "ratio": pa.array(compressed_sizes / np.maximum(lengths, 1), mask=lengths == 0),
        "repetitive_share": compute_chunk_share(
            compressed_chunk_sizes < rules.chunk.least * chunk_size
        ),
        "incompressible_share": compute_chunk_share(
            compressed_chunk_sizes > rules.chunk.most * chunk_size
        ),
    }
