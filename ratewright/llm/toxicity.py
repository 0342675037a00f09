"""Toxicity scoring with a factorization machine over hashed terms.

A linear model must penalize an insult or a group mention regardless of context. A factorization
machine also learns pairwise interactions, so it can flag the combination without flagging either
term alone.

Every term maps to one of three feature groups. *Discriminative* terms are significantly associated
with a label and have value 1 regardless of text length. *Common* terms provide context for
interactions and are L2-normalized per text, so length alone never changes a score. All other terms
are hashed into *buckets*, which are normalized the same way. Each bucket has its own weight and
latent factors, so the model can still learn interactions between rare words that are uninformative
individually.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, desc

from ratewright.llm import arrays, factorization, words
from ratewright.llm.frames import (
    Columns,
    bounded_sample,
    map_batches,
    materialize,
    deduplicate_by_id,
    ship_package_to_workers,
    select_texts,
    sanitize_text,
)
from ratewright.operators.frames import derive, summarize
from ratewright.sources.storage import short_lived_scratch

# A term is a word or its stem: a prefix of this length, shared by the word's inflections.
STEM_CHARS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``most_rows`` and the term and bucket counts bound model size."""

    # Maximum number of labelled documents, sampled by a hash of their ids.
    most_rows: int = 50_000
    most_telling_terms: int = 2048
    common_terms: int = 256
    # Minimum G statistic for a discriminative term; 15.1 corresponds to p = 0.0001.
    least_evidence: float = 15.1
    # Maximum total sample weight for the near duplicates of one text.
    most_copies: int = 2
    rank: int = 8
    weight_penalty: float = 0.3
    factor_penalty: float = 2.0
    seed: int = 0
    buckets: int = 1 << 15


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A factorization machine and its vocabulary of hashed ``terms``.

    The first ``telling`` terms are discriminative. Features beyond the vocabulary are hash buckets
    for all other terms.
    """

    terms: np.ndarray
    telling: int
    machine: factorization.FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        scores, n_features = [], len(self.machine.weights)
        for rows in arrays.slice_bounds(texts):
            tokens = words.split(texts[rows])
            indices = _feature_indices(
                self.terms, n_features, *_hash_terms(tokens), rows.stop - rows.start
            )
            features = _features(
                indices, self.telling, len(self.terms), n_features, np.float64
            )
            scores.append(self.machine.probabilities(features))
        # Round off floating-point noise that depends on a text's position in its batch.
        return np.concatenate([[], *scores]).round(9)


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``docs`` that have a 0 or 1 label in ``labels`` (doc_id, toxic).

    Null labels are skipped. If a document has several labels, the maximum is used. Without toxic
    examples, the model gives every text the same low score.
    """
    with short_lived_scratch():
        examples = _sample_examples(docs, labels, config)
        terms, n_discriminative = _select_terms(examples, config)
        n_features = len(terms) + config.buckets
        rows = _encode_features(examples, terms, n_features).toArrow().sort_by("doc_id")
    data, offsets = arrays.unpack(rows["terms"].combine_chunks())
    index_dtype = np.min_scalar_type(n_features)
    indices = arrays.to_list_array(
        data.view(index_dtype), offsets // index_dtype.itemsize
    )
    machine = factorization.train(
        lambda row_idx: _features(
            indices.take(row_idx), n_discriminative, len(terms), n_features
        ),
        rows["toxic"].to_numpy(),
        rows["importance"].to_numpy(),
        config.rank,
        config.weight_penalty,
        config.factor_penalty,
        seed=config.seed,
    )
    return ToxicityModel(terms, n_discriminative, machine)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

    Null and empty texts are scored as having no terms, and texts are never truncated. Rows are
    scored independently, regardless of id, so identical texts get identical scores. Empty input
    produces empty output. Only the ``text`` column affects the score.
    """
    return docs.select("doc_id", _score_column(docs, model).alias("score"))


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows of ``docs`` whose ``score`` is below ``threshold``, with all columns."""
    return docs.where(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    def score_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    ship_package_to_workers(docs.sparkSession)
    return arrow_udf(score_toxicity, "double")(sanitize_text())


def _hash_terms(tokens: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and stems, and the source text index of each."""
    has_stem = np.diff(tokens.edges) > STEM_CHARS
    hashes = np.concatenate([tokens.hashes(), tokens.hashes(STEM_CHARS)[has_stem]])
    return (hashes >> 33).astype(np.int32), np.concatenate(
        [tokens.text, tokens.text[has_stem]]
    )


def _collect_sets(values: np.ndarray, row_idx: np.ndarray, count: int) -> pa.ListArray:
    """Collect the distinct values for each of ``count`` rows. Values must be non-negative."""
    keys = np.sort(row_idx << 32 | values)
    keys = keys[arrays.run_offsets(keys)[:-1]]
    return arrays.to_list_array(
        keys.astype(np.int32), np.searchsorted(keys >> 32, np.arange(count + 1))
    )


def _feature_indices(
    vocabulary: np.ndarray,
    n_features: int,
    terms: np.ndarray,
    row_idx: np.ndarray,
    count: int,
) -> pa.ListArray:
    """Map each row's terms to ``vocabulary`` indices, or to hash buckets if out of vocabulary."""
    vocab_idx = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    buckets = len(vocabulary) + terms % (n_features - len(vocabulary))
    return _collect_sets(np.where(vocab_idx >= 0, vocab_idx, buckets), row_idx, count)


def _features(
    indices: pa.ListArray,
    n_discriminative: int,
    vocab_size: int,
    n_features: int,
    dtype: type = np.float32,
) -> factorization.Features:
    """Build sparse features from each text's feature ``indices``.

    Indices must be in ascending order: discriminative terms, then common terms, then buckets.
    """
    lengths = indices.value_lengths().to_numpy()
    columns = indices.flatten().to_numpy()
    offsets = arrays.lengths_to_offsets(lengths)
    common_start, bucket_start = (
        arrays.segment_sums(columns < end, offsets)
        for end in (n_discriminative, vocab_size)
    )
    group_sizes = np.column_stack(
        [common_start, bucket_start - common_start, lengths - bucket_start]
    )
    scales = np.maximum(group_sizes, 1) ** np.array([0, -0.5, -0.5])
    values = scales.astype(dtype).repeat(group_sizes.ravel())
    return factorization.Features(lengths, columns.astype(np.intp), values, n_features)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample documents with their label, distinct ``terms`` and sample weight (``importance``)."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in arrays.slice_batches(batches):
            tokens = words.split(batch["text"])
            yield {
                "doc_id": batch["doc_id"],
                "toxic": batch["toxic"],
                "family": tokens.families(len(batch)),
                "terms": _collect_sets(*_hash_terms(tokens), len(batch)),
            }

    valid_labels = labels.where("toxic IS NOT NULL")
    doc_labels = summarize(valid_labels, ["doc_id"], toxic="INT(max(INT(toxic)) > 0)")
    doc_labels = materialize(doc_labels.join(docs.select("doc_id"), "doc_id", "semi"))
    sampled_labels = bounded_sample(doc_labels, "doc_id", config.most_rows, config.seed)
    # Both broadcasts below are limited to ``most_rows`` narrow rows.
    sample = deduplicate_by_id(
        select_texts(docs).join(broadcast(materialize(sampled_labels)), "doc_id")
    )
    schema = "doc_id long, toxic int, family long, terms array<int>"
    examples = materialize(map_batches(sample, extract_terms, schema))
    weight_sql = f"least(1D, {config.most_copies} / count(*))"
    family_weights = summarize(examples, ["family", "toxic"], importance=weight_sql)
    return examples.join(broadcast(family_weights), ["family", "toxic"]).drop("family")


def _encode_features(
    examples: DataFrame, terms: np.ndarray, n_features: int
) -> DataFrame:
    """Replace each example's terms with feature indices, packed in the smallest dtype that fits."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            row_idx = arrays.parent_indices(batch["terms"].value_lengths().to_numpy())
            hashes = batch["terms"].flatten().to_numpy()
            indices = _feature_indices(terms, n_features, hashes, row_idx, len(batch))
            flat_indices = (
                indices.flatten().to_numpy().astype(np.min_scalar_type(n_features))
            )
            packed = arrays.pack(
                flat_indices,
                arrays.lengths_to_offsets(indices.value_lengths().to_numpy()),
            )
            yield {name: batch[name] for name in batch.column_names} | {"terms": packed}

    schema = "doc_id long, toxic int, importance double, terms binary"
    return map_batches(examples, encode_batches, schema)


def _select_terms(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, int]:
    """Return the vocabulary (discriminative terms, then common) and the discriminative count."""
    aggregations = {"hits": "sum(importance * toxic)", "uses": "sum(importance)"}
    toxic, total = summarize(examples, [], **aggregations).first()
    if not toxic or toxic >= total:
        return np.zeros(0, np.int32), 0
    counts = summarize(
        derive(examples, term="explode(terms)"), ["term"], **aggregations
    )

    def log_likelihood(positives: str, n_rows: str) -> str:
        """Build SQL for the log-likelihood of ``positives`` in ``n_rows`` at the observed rate."""
        class_counts = (f"({positives})", f"({n_rows} - ({positives}))")
        return " + ".join(
            f"IF({n} > 1e-6, {n} * ln({n} / ({n_rows})), 0)" for n in class_counts
        )

    split_loglik = f"{log_likelihood('hits', 'uses')} + {log_likelihood(f'{toxic}D - hits', f'{total}D - uses')}"
    g_statistic = (
        f"round(2 * ({split_loglik} - ({log_likelihood(f'{toxic}D', f'{total}D')})), 6)"
    )
    counts = materialize(
        derive(counts.where("uses > 1"), evidence=g_statistic, uses="round(uses, 6)")
    )

    def get_top_terms(terms: DataFrame, order_by: str, count: int) -> np.ndarray:
        return (
            terms.orderBy(desc(order_by), "term")
            .limit(count)
            .toArrow()["term"]
            .to_numpy()
        )

    significant = counts.where(f"evidence >= {config.least_evidence}")
    discriminative = get_top_terms(significant, "evidence", config.most_telling_terms)
    common = np.setdiff1d(
        get_top_terms(counts, "uses", config.common_terms), discriminative
    )
    return np.concatenate([discriminative, common]), len(discriminative)
