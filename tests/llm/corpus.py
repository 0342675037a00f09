"""Synthetic documents and helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ratewright.sources.storage import stage

# Extra input columns that test for name collisions with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "size",
    "score",
    "start",
    "spans",
    "kept",
    "shard",
    "count",
    "a.b",
]


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnoprstu"
) -> str:
    """Generate Zipf-distributed words from a vocabulary that depends only on the alphabet."""
    rng = random.Random(alphabet)
    vocabulary = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(600)
    ]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_texts() -> dict[int, str | None]:
    passage = generate_text(1, 70)
    return {
        -(2**63): generate_text(2, 90),
        -5: passage,
        0: None,
        1: "",
        2: " \t\n\x0b\x0c\r",
        3: "One",
        4: "one  TWO",
        5: f"{generate_text(3, 30)} {passage}\n{generate_text(4, 30)}",
        6: passage,
        7: "naïve Ünïcödé\u00a0 日本語の文 🙂🙂 \u2003 x\u0085\ny\x00z <|endoftext|> it's  ok\n\n"
        * 9,
        8: "a" * 3000,
        9: "spam, eggs\n" * 200 + "\n \n \n#*$%&|<>",
        10: None,
        11: "12 345 !?",
        12: generate_text(5, 200_000),
        2**63 - 1: generate_text(6, 1500),
    }


def create_documents_df(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple[int | None, str | None]],
    **columns: list,
) -> DataFrame:
    """Create a documents DataFrame staged as three files, including ``CONFLICTING_COLUMNS``."""
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    table = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(columns.get("lang", [None] * len(rows)), pa.string()),
        "source": pa.array(columns.get("source", [None] * len(rows)), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return stage(spark.createDataFrame(pa.table(table)).repartition(3))


def load_sample_texts(folder: Path) -> dict[int, str | None]:
    table = pq.read_table(folder / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries keyed by ID, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def as_bytes(token_ids: Iterable[int]) -> bytes:
    return np.array(list(token_ids), "<u4").tobytes()
