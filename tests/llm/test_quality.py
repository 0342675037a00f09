import base64
import random
from collections import Counter

import pytest

from ratewright.llm import quality, queries
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    load_sample_texts,
    split_words,
)


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def assert_counts(actual, texts):
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert compute_reference_counts(text).items() <= actual[doc_id].items()
        assert not (actual[doc_id]["base_failed"] and actual[doc_id]["kept"])


def generate_random_text(n_words):
    """Generate synthetic text from word-sized chunks of Base85-encoded random bytes."""
    words = (base64.b85encode(random.Random(n).randbytes(12)) for n in range(n_words))
    return b" ".join(words).decode()


def generate_templated_text(n_words):
    """Generate distinct templated URLs whose redundancy only the compression check detects."""
    return " ".join(f"https://shop.example/catalogue/page/{n}" for n in range(n_words))


def test_edge_case_counts_match_reference(awkward_docs, awkward):
    assert_counts(collect_by_id(quality.assess_quality(awkward_docs)), awkward)


def test_query_matches_reference_counts_and_keeps_high_quality_documents(
    spark, sample_dir
):
    actual = collect_by_id(queries.quality_verdicts(spark, sample_dir))
    assert_counts(actual, load_sample_texts(sample_dir))
    high_quality = collect_by_id(
        queries.read(spark, sample_dir, "labels").where("quality = 1")
    )
    assert all(
        actual[doc_id]["kept"] or actual[doc_id]["base_failed"]
        for doc_id in high_quality
    )
    low_quality = collect_by_id(
        queries.read(spark, sample_dir, "labels").where("quality = 0")
    )
    assert sum(actual[doc_id]["reason"] == "repetitive" for doc_id in low_quality) > 5


def test_each_rule_reports_its_rejection_reason(spark):
    reasons = {
        generate_text(1, 50): None,
        generate_text(2, 9000): None,
        generate_text(1, 49): "too_short",
        f"{generate_text(3, 40)} {generate_text(3, 40)}": "repeated_words",
        generate_templated_text(300): "repetitive",
        generate_random_text(300): "incompressible",
        f"{generate_text(4, 1000)} {generate_templated_text(115)}": "repetitive_chunks",
        f"{generate_text(4, 1000)} {generate_random_text(210)}": "incompressible_chunks",
    }
    actual = collect_by_id(
        quality.assess_quality(create_documents_df(spark, enumerate(reasons)))
    )
    assert [actual[n]["reason"] for n in range(len(reasons))] == list(reasons.values())
    assert all(row["kept"] == (row["reason"] is None) for row in actual.values())


def test_adaptive_thresholds_are_tighter_and_robust_to_duplicates(spark):
    # Padded text is slightly too compressible here, but within the range of prose in other corpora.
    padded = generate_text(-1, 400).replace(" ", "### ")
    texts = {n: generate_text(n, int(100 * 1.01**n)) for n in range(300)}
    docs = create_documents_df(spark, texts | dict.fromkeys(range(1000, 1200), padded))
    assert (
        quality.assess_quality(docs, quality.QualityRules(fences=None))
        .where("NOT kept")
        .count()
        == 0
    )
    assert (
        collect_by_id(quality.assess_quality(docs).where("kept")).keys() == texts.keys()
    )


@pytest.mark.parametrize("n_docs", [40, 1500])
def test_rejects_low_quality_length_outliers_regardless_of_corpus_size(spark, n_docs):
    texts = {n: generate_text(n, int(400 * 10 ** (n / n_docs))) for n in range(n_docs)}
    texts |= {
        -1: generate_text(5001, 150),
        -2: generate_text(5002, 9000),
        -3: generate_text(5003, 40_000),
    }
    # Synthetic low-quality padded texts: one shorter than most of the corpus, the rest longer.
    lengths = [150, *range(6000, 40_000, 3000)]
    docs = create_documents_df(
        spark, texts | {-n: generate_text(n, n).replace(" ", "### ") for n in lengths}
    )
    assert (
        quality.assess_quality(docs, quality.QualityRules(fences=None))
        .where("NOT kept")
        .count()
        == 0
    )
    assert (
        collect_by_id(quality.assess_quality(docs).where("kept")).keys() == texts.keys()
    )


def test_low_quality_texts_in_top_length_bucket_do_not_widen_thresholds(spark):
    texts = {n: generate_text(n, int(400 * 1.01**n)) for n in range(200)}
    texts |= {n: generate_text(n, 5500) for n in range(200, 216)}
    # Synthetic low-quality texts make up a third of the top length bucket.
    low_quality = {
        -n: generate_text(1000 + n, 3700).replace(" ", "### ") for n in range(1, 9)
    }
    actual = collect_by_id(
        quality.assess_quality(create_documents_df(spark, texts | low_quality)).where(
            "kept"
        )
    )
    assert actual.keys() == texts.keys()


def test_returns_one_result_per_row_including_null_and_duplicate_ids(spark, no_docs):
    assert (
        quality.assess_quality(
            create_documents_df(spark, [(None, None), (1, ""), (1, "")])
        ).count()
        == 3
    )
    assert quality.assess_quality(no_docs).collect() == []
