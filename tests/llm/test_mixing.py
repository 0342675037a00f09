import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from ratewright.llm import mixing, queries
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    load_sample_texts,
    split_words,
)


def apportion_sequentially(votes, total_seats):
    seats = [0] * len(votes)
    for _ in range(total_seats):
        quotients = [
            Fraction(n_votes, 2 * n_seats + 1) for n_votes, n_seats in zip(votes, seats)
        ]
        seats[quotients.index(max(quotients))] += 1
    return seats


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped


def sum_by_source(rows, column):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row[column]
    return totals


def assert_valid_mixing_plan(mix_plan, texts):
    assert {doc_id: row["size"] for doc_id, row in mix_plan.items()} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    sizes = sum_by_source(mix_plan.values(), "size")
    allocated = sum_by_source(mix_plan.values(), "taken")
    targets = compute_reference_targets(sizes)
    for row in mix_plan.values():
        assert (
            row["source_size"] == sizes[row["source"]]
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert allocated[row["source"]] == pytest.approx(
            row["target"], rel=0.005, abs=1
        )


@pytest.fixture(scope="module")
def skewed(spark, awkward):
    """Build a corpus with a large multi-shard source, tiny sources, an empty one and a null source."""
    texts = {n: generate_text(n, n % 60) for n in range(100, 1500)} | {
        **awkward,
        12: generate_text(5, 9000),
    }
    sources = ["hot"] * 1000 + ["Z", "é", "", "a"] * 100
    sources += ["empty" if text is None else None for text in awkward.values()]
    rows = [*texts.items(), (101, texts[101]), (None, "no id")]
    return texts, create_documents_df(spark, rows, source=[*sources, "hot", "hot"])


def test_apportion_matches_sequential_reference(spark):
    rng = random.Random(1)
    elections = [([3, 3, 3, 9], total_seats) for total_seats in range(12)] + [
        (
            [rng.choice([1, 5, 40, 999]) for _ in range(rng.randint(1, 9))],
            rng.randint(0, 300),
        )
        for _ in range(40)
    ]
    rows = [
        (election_id, party, n_votes, total_seats)
        for election_id, (votes, total_seats) in enumerate(elections)
        for party, n_votes in enumerate(votes)
    ]
    parties = spark.createDataFrame(
        rows, "election int, party int, votes long, house long"
    )
    actual = sorted(mixing.apportion(parties, ["election"], "party").collect())
    assert [row.seats for row in actual] == [
        n for election in elections for n in apportion_sequentially(*election)
    ]


def test_source_mix_meets_targets_without_python_udfs(spark, sample_dir, plan_of):
    mix_plan = queries.source_mix(spark, sample_dir)
    assert_valid_mixing_plan(collect_by_id(mix_plan), load_sample_texts(sample_dir))
    assert "Python" not in plan_of(mix_plan)


def test_mix_of_skewed_sources_is_independent_of_partitioning(skewed, request):
    texts, docs = skewed
    mix_plan = collect_by_id(mixing.plan_mix(docs, queries.MIX_CONFIG))
    assert_valid_mixing_plan(mix_plan, texts)
    request.getfixturevalue("as_if_large")
    assert (
        collect_by_id(mixing.plan_mix(docs.repartition(7), queries.MIX_CONFIG))
        == mix_plan
    )


def test_mixed_corpus_word_counts_match_plan(skewed):
    texts, docs = skewed
    config = mixing.MixConfig(
        {"hot": 1, "a": 3, None: 1}, budget=0.5, most_repeats=3, seed=9
    )
    mix_plan = collect_by_id(mixing.plan_mix(docs, config))
    mixed_docs = mixing.mix_corpus(docs, config)
    allocated = sum_by_source(mix_plan.values(), "taken")
    sizes = sum_by_source(mix_plan.values(), "size")
    assert allocated["Z"] == 0 and allocated["a"] == pytest.approx(
        3 * sizes["a"], rel=0.005
    )
    assert allocated["hot"] == pytest.approx(allocated[None], rel=0.01)

    word_counts = Counter()
    for row in mixed_docs.collect():
        assert row.text in texts[row.doc_id] and row.n_chars == len(row.text)
        word_counts[row.doc_id] += len(split_words(row.text))
    assert mixed_docs.dtypes == docs.dtypes
    assert word_counts == {
        doc_id: row["taken"] for doc_id, row in mix_plan.items() if row["taken"]
    }


def test_blank_or_empty_corpus_yields_empty_mix(spark, no_docs):
    mix_plan = mixing.plan_mix(
        create_documents_df(spark, {1: None, 2: " "}), queries.MIX_CONFIG
    )
    assert [(row.target, row.taken) for row in mix_plan.collect()] == [(0, 0)] * 2
    assert mixing.mix_corpus(no_docs, queries.MIX_CONFIG).collect() == []
