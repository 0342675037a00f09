import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm import queries, repeats
from ratewright.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    load_sample_texts,
)

RUNS = st.tuples(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=9), st.integers(1, 12)
)
STRINGS = st.binary() | st.lists(RUNS).map(
    lambda runs: b"".join(bytes(a) * n for a, n in runs)
)


def remove_repeats_reference(texts, min_bytes):
    """Return each document's removed spans and remaining bytes using a set of seen substrings."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": spans,
            "kept": retained,
        }
    return result


@settings(max_examples=300, deadline=None, database=None)
@given(text=STRINGS)
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_array] == suffixes
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def test_edge_case_texts_match_reference(awkward_docs, awkward):
    assert collect_by_id(
        repeats.remove_repeats(awkward_docs)
    ) == remove_repeats_reference(awkward, 100)


def test_min_length_is_exact_and_matches_respect_document_boundaries(spark):
    passage = generate_text(1, 60)
    texts = {
        1: passage[:150],
        2: passage[150:],
        3: f"#{passage[:99]}#",
        4: f"%{passage[:100]}%",
    }
    actual = collect_by_id(
        repeats.remove_repeats(
            create_documents_df(spark, {**texts, 5: passage[80:220]})
        )
    )
    assert [doc_id for doc_id, row in actual.items() if row["spans"]] == [4]
    assert actual[4]["kept"] == b"%%"


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("min_bytes", [12, 100])
def test_splitting_skewed_anchors_preserves_all_matches(spark, monkeypatch, min_bytes):
    monkeypatch.setattr(repeats, "MOST_EXCERPTS_PER_KEY", 3)
    rng = random.Random(min_bytes)
    passage = generate_text(1, 50)

    def make_padding():
        return "".join(rng.choices("ab", k=rng.randint(0, 30)))

    texts = {
        n: f"{make_padding()}{passage[: rng.choice([40, 97, 250])]}{make_padding()}"
        for n in range(300)
    }
    texts |= dict.fromkeys(range(300, 450), texts[7])
    actual = collect_by_id(
        repeats.remove_repeats(create_documents_df(spark, texts), min_bytes)
    )
    assert actual == remove_repeats_reference(texts, min_bytes)


@pytest.mark.usefixtures("as_if_large")
def test_query_matches_brute_force_reference(spark, sample_dir):
    assert sorted(queries.removed_repeats(spark, sample_dir).collect()) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in map(
            dict.values,
            remove_repeats_reference(load_sample_texts(sample_dir), 100).values(),
        )
    ]


def test_substring_deduplication_preserves_schema_and_valid_utf8(spark):
    # Both accented letters share a UTF-8 lead byte, so the duplicate span ends mid-character.
    passage = generate_text(1, 60)
    texts = [
        (1, f"{passage}é"),
        (2, f"x{passage}èy"),
        (3, passage),
        (4, None),
        (None, "z"),
    ]
    docs = create_documents_df(spark, [*texts, texts[0]])
    result = repeats.deduplicate_substrings(docs)
    assert result.dtypes == docs.dtypes
    assert {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in collect_by_id(result).items()
    } == {
        1: (f"{passage}é", len(passage) + 1),
        2: ("xy", 2),
        3: ("", 0),
        4: (None, None),
    }


def test_empty_input_returns_no_rows(no_docs):
    assert repeats.remove_repeats(no_docs).collect() == []
