"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). When an operator outputs
text, token ids or files, its query reports their sizes and digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from ratewright.llm import (
    language,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    simhash,
    token_store,
    toxicity,
    warc,
)
from ratewright.llm.tokenizing import Vocabulary
from ratewright.sources.storage import resolve_output_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 1024

QUERY_ID_STRIDE = 20
NUM_NEIGHBOURS = 20

TOXICITY_THRESHOLD = 0.3

# Holdout splits, excluded from training so the two classifiers can be evaluated on them.
LANGUAGE_HELD_OUT = "(crc32(BINARY(STRING(doc_id))) % 3 = 1)"
TOXICITY_HELD_OUT = "(crc32(BINARY(STRING(doc_id))) % 4 = 2)"

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, most_repeats=2)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.load(os.path.join(folder, TOKENIZER_FILE), EOS_TOKEN_ID)


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    return toxicity.fit(
        docs, read(spark, folder, "labels").where(f"NOT {TOXICITY_HELD_OUT}")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    docs = read(spark, folder, "documents")
    pieces = packing.tokenize_into_pieces(
        docs, load_vocabulary(tokenizer_dir), SEQUENCE_TOKENS
    )
    checksummed = pieces.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return packing.pack(checksummed, SEQUENCE_TOKENS)


def stored_tokens(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, read them back and return a summary of each."""
    store_path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    token_store.write_store(
        read(spark, folder, "documents"), store_path, load_vocabulary(tokenizer_dir)
    )
    stored = token_store.read_store(spark, store_path)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted primary language and number of monolingual spans."""
    docs = read(spark, folder, "documents")
    model = language.fit(docs.where(f"NOT {LANGUAGE_HELD_OUT}"))
    return language.detect_languages(docs, model).selectExpr(
        "doc_id",
        f"{LANGUAGE_HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "size(spans) AS n_spans",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Run a nearest-neighbour search over all embeddings, using every twentieth id as a query."""
    vectors = read(spark, folder, "embeddings")
    queries = vectors.where(f"vec_id % {QUERY_ID_STRIDE} = 0")
    return neighbours.search(neighbours.build_index(vectors), queries, NUM_NEIGHBOURS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first id in its near-duplicate group."""
    return simhash.find_near_duplicates(read(spark, folder, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, compression ratio, filter result and rejection reason."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = quality.assess_quality(read(spark, folder, "documents"))
    return assessed.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "ratio"
    )


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of duplicate bytes removed per document and a digest of the remainder."""
    return repeats.remove_repeats(read(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "BIGINT(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = read(spark, folder, "documents")
    return toxicity.score(docs, fit_toxicity_model(spark, docs, folder)).selectExpr(
        "doc_id",
        f"{TOXICITY_HELD_OUT} AS held_out",
        "score",
        f"INT(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def archived_pages(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = f"{resolve_output_dir(spark, output_dir)}/archives"
    warc.write_archives(read(spark, folder, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "refers_to",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mix_plan = mixing.plan_mix(read(spark, folder, "documents"), MIX_CONFIG)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")
