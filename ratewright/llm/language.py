"""Document-level and span-level language identification.

Each word's script restricts the candidate languages, which are then scored on the word's character
n-grams. Viterbi decoding labels all words in a text jointly, with a penalty for each language
switch so that an isolated word does not start a new span.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratewright.llm import arrays, words
from ratewright.llm.frames import Columns, map_batches, map_texts, sanitize_text
from ratewright.llm.viterbi import decode_labels
from ratewright.operators.frames import summarize

UNDETERMINED = "und"

# N-grams of up to NGRAM_ORDERS characters are hashed into NUM_BUCKETS buckets. These are followed
# by a sentinel bucket for "no n-gram" and then by the word counts per script.
NGRAM_ORDERS = 4
BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS
NUM_COUNTERS = NUM_BUCKETS + 1 + words.SCRIPT_COUNT
SMOOTHING = 1e-7

# Together with NUM_BUCKETS, this caps the size of the model sent to tasks at 64 MiB.
MAX_LANGUAGES = 512

# A script is allowed for a language if at least this fraction of the language's words use it.
MIN_SCRIPT_SHARE = 0.005

# Scores are integers in units of 1 / SCORE_SCALE nats. One word can penalize a language by at most
# MAX_WORD_NATS, unless its script excludes that language.
SCORE_SCALE = 64
MAX_WORD_NATS = 8
EXCLUDED_SCORE = -(1 << 20)

SWITCH_PENALTY_NATS = 12.0

PREDICTIONS_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, stop: long, lang: string>>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """N-gram bucket weights and allowed scripts per language, most frequent language first."""

    languages: tuple[str, ...]
    weights: np.ndarray
    allowed: np.ndarray

    def word_scores(self, vocab: words.Words) -> np.ndarray:
        """Return a (language, word) matrix of scores relative to each word's best language."""
        buckets, offsets = _hash_ngrams(vocab)
        raw_scores = [
            arrays.segment_sums(row.take(buckets).sum(axis=0), offsets)
            for row in self.weights
        ]
        allowed = self.allowed[:, vocab.scripts()]
        scores = np.where(allowed, raw_scores, np.iinfo(np.int64).min // 2)
        relative_scores = np.maximum(
            scores - scores.max(axis=0), -MAX_WORD_NATS * SCORE_SCALE
        )
        return np.where(allowed, relative_scores, EXCLUDED_SCORE).astype(np.int32)


def fit(docs: DataFrame) -> LanguageModel:
    """Fit a model on n-gram and script counts from ``docs`` (text, lang), skipping null labels.

    If the training data contains no letters, the model's only language is ``UNDETERMINED``.
    """
    labelled_docs = docs.where("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    names = sorted(
        row.lang
        for row in labelled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    schema = "language int, counter int, count long"
    partial_counts = map_batches(
        labelled_docs, partial(_count_features, names=names), schema
    )
    totals = summarize(
        partial_counts, ["language", "counter"], count="sum(count)"
    ).toArrow()
    counts = np.zeros((len(names), NUM_COUNTERS))
    counts[totals["language"].to_numpy(), totals["counter"].to_numpy()] = totals[
        "count"
    ]
    return _build_model(names, counts)


def detect_languages(
    docs: DataFrame, model: LanguageModel, switch_nats: float = SWITCH_PENALTY_NATS
) -> DataFrame:
    """Return each row's ``doc_id``, primary language ``lang_pred``, ``score`` and ``spans``.

    Spans are labelled character ranges aligned to word boundaries. The primary language covers the
    most word characters, with ties broken by training frequency. The score is its fraction of all
    word characters multiplied by its probability over the words assigned to it.

    Texts that are null or have no letters are ``UNDETERMINED`` with score 0. A script that belongs
    to no language excludes none. Texts are never truncated. Rows are labelled independently,
    regardless of id, and only ``text`` affects the prediction. Empty input yields empty output.
    """
    predict = partial(_predict, model=model, penalty=round(switch_nats * SCORE_SCALE))
    slice_bytes = arrays.SLICE_BYTES * 8 // max(8, len(model.languages))
    return map_texts(docs, predict, PREDICTIONS_SCHEMA, slice_bytes)


def _hash_ngrams(vocab: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram buckets by (order, position) and word offsets, after space-padding each word."""
    padded = np.insert(vocab.points, np.repeat(vocab.edges, 2)[1:-1], ord(" "))
    offsets = vocab.edges + 2 * np.arange(len(vocab.edges))
    buckets = np.empty((NGRAM_ORDERS, len(padded)), np.int32)
    hashes = np.zeros(len(padded), np.uint32)
    for order, row in enumerate(buckets):
        hashes = (hashes ^ hashes >> 15 ^ np.roll(padded, -order)) * np.uint32(
            0x9E3779B1
        )
        row[:] = hashes >> (32 - BUCKET_BITS)
        row[offsets[1:, None] - 1 - np.arange(order)] = NUM_BUCKETS
    return buckets, offsets


def _count_features(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[Columns]:
    counts_by_language = defaultdict(partial(np.zeros, NUM_COUNTERS))
    for batch in batches:
        for name in batch["lang"].unique():
            counts = counts_by_language[names.index(name.as_py())]
            for chunk in arrays.slice_batches(
                [batch.filter(pc.equal(batch["lang"], name))]
            ):
                vocab, word_ids = words.split(chunk["text"]).distinct()
                buckets, offsets = _hash_ngrams(vocab)
                scripts = vocab.scripts()
                freqs = np.bincount(word_ids) * (scripts != words.NO_LETTER)
                counts[NUM_BUCKETS + 1 :] += np.bincount(
                    scripts, freqs, words.SCRIPT_COUNT
                )
                freqs = np.repeat(freqs.astype(float), np.diff(offsets))
                counts[: NUM_BUCKETS + 1] += sum(
                    np.bincount(row, freqs, NUM_BUCKETS + 1) for row in buckets
                )
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts)
        yield {
            "language": np.full(len(nonzero), language),
            "counter": nonzero,
            "count": counts[nonzero],
        }


def _build_model(names: list[str], counts: np.ndarray) -> LanguageModel:
    n_words = counts[:, NUM_BUCKETS + 1 :].sum(axis=1)
    order = [i for i in np.argsort(-n_words, kind="stable") if n_words[i]]
    if not order:
        return _build_model([UNDETERMINED], np.ones((1, NUM_COUNTERS)))
    ngram_counts = counts[order, :NUM_BUCKETS]
    script_counts = counts[order, NUM_BUCKETS + 1 :]
    # Each character is counted once per n-gram order, so average over orders instead of summing.
    log_probs = (
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True) + SMOOTHING)
        / NGRAM_ORDERS
    )
    weights = np.pad(
        np.rint(log_probs * SCORE_SCALE).astype(np.int16), [(0, 0), (0, 1)]
    )
    allowed = script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    allowed |= ~allowed.any(axis=0)
    return LanguageModel(tuple(names[i] for i in order), weights, allowed)


def _predict(texts: pa.Array, model: LanguageModel, penalty: int) -> Columns:
    tokens = words.split(texts)
    n_langs = len(model.languages)
    vocab, word_ids = tokens.distinct()
    alphabetic_idx = np.flatnonzero(vocab.scripts().take(word_ids) != words.NO_LETTER)
    text_idx = tokens.text[alphabetic_idx]
    starts = tokens.starts[alphabetic_idx]
    lengths = np.diff(tokens.edges)[alphabetic_idx]
    scores = model.word_scores(vocab).take(word_ids[alphabetic_idx], axis=1)
    labels = decode_labels(scores, np.diff(text_idx, prepend=-1) > 0, penalty)

    char_counts = np.bincount(
        text_idx * n_langs + labels, lengths, len(texts) * n_langs
    ).reshape(-1, n_langs)
    primary_lang = char_counts.argmax(axis=1)
    total_chars = char_counts.sum(axis=1)
    text_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    is_primary = labels == primary_lang[text_idx]
    logits = (
        np.array(
            [arrays.segment_sums(row * is_primary, text_offsets) for row in scores]
        )
        / SCORE_SCALE
    )
    probability = np.exp(
        logits[primary_lang, np.arange(len(texts))]
        - np.logaddexp.reduce(logits, axis=0)
    )

    names = pa.array([*model.languages, UNDETERMINED])
    span_offsets = arrays.run_offsets(text_idx * n_langs + labels)
    first_word = span_offsets[:-1]
    last_word = span_offsets[1:] - 1
    spans = pa.StructArray.from_arrays(
        [
            starts[first_word],
            starts[last_word] + lengths[last_word],
            names.take(labels[first_word]),
        ],
        ["start", "stop", "lang"],
    )
    return {
        "lang_pred": names.take(np.where(total_chars > 0, primary_lang, n_langs)),
        "score": probability * char_counts.max(axis=1) / np.maximum(total_chars, 1),
        "spans": arrays.to_list_array(spans, np.searchsorted(first_word, text_offsets)),
    }
