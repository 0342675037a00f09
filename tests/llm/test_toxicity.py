import numpy as np
import pyarrow as pa
import pytest

from ratewright.llm import queries, toxicity
from ratewright.llm.factorization import FactorizationMachine
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text

# Synthetic placeholders for an insult and a group identity term.
INSULT, GROUP = "zzvile", "qqfolk"


def fit_toxicity_model(spark, texts, labels, **config_overrides):
    labels_df = spark.createDataFrame(list(labels), "doc_id long, toxic int")
    return toxicity.fit(
        create_documents_df(spark, texts),
        labels_df,
        toxicity.TrainingConfig(**config_overrides),
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, generate_text(n, 40) + f" {INSULT}" * (n % 8 == 0)) for n in range(400)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (1, None),
        (8, 0),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        spark, [*texts, texts[0], (None, "x"), (400, None)], [*labels, (400, 0)]
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(
        np.array([0.5]), rng.normal(size=5), rng.normal(size=(5, 3))
    )
    features = rng.normal(size=5)
    interactions = np.triu(
        fm.factors @ fm.factors.T * np.outer(features, features), 1
    ).sum()
    assert fm.logits(features[None]) == pytest.approx(
        0.5 + features @ fm.weights + interactions
    )


def test_learns_xor_word_interaction(spark):
    # Each of the two words is toxic with one group and non-toxic with the other.
    cases = {
        f"{INSULT} {GROUP}": 1,
        f"{INSULT} wwkin": 0,
        f"yylow {GROUP}": 0,
        "yylow wwkin": 1,
    }
    phrases = list(cases) * 400
    texts = {
        n: f"{generate_text(n, 8)} {phrase} {generate_text(-n - 9999, 8)}"
        for n, phrase in enumerate(phrases)
    }
    labels = [(n, cases[phrase]) for n, phrase in enumerate(phrases)]
    scores = fit_toxicity_model(spark, texts, labels[:1200]).scores(
        pa.array(list(texts.values())[1200:])
    )
    assert np.mean((scores >= 0.5) == [label for _, label in labels[1200:]]) > 0.95


def test_learns_rare_word_interaction_without_marginal_signal(spark):
    # Each word occurs in 4% of the synthetic texts. The toxic rate is 25% with or without it.
    pair = f"{INSULT} {GROUP}"
    phrases = ([pair] + [INSULT, GROUP] * 3 + ["yylow"] * 24 + [""] * 69) * 60
    texts = {n: f"{generate_text(n, 60)} {phrase}" for n, phrase in enumerate(phrases)}
    labels = [(n, int(phrase in (pair, "yylow"))) for n, phrase in enumerate(phrases)]
    model = fit_toxicity_model(spark, texts, labels)
    held_out = [generate_text(n, 60) for n in range(9000, 9100)]

    def compute_flag_rate(phrase):
        scores = model.scores(pa.array([f"{text} {phrase}" for text in held_out]))
        return np.mean(scores >= queries.TOXICITY_THRESHOLD)

    assert compute_flag_rate(pair) > 0.9
    assert max(map(compute_flag_rate, [INSULT, GROUP, ""])) < 0.05


def test_scores_are_constant_without_toxic_examples(spark):
    texts = {n: generate_text(n, 40) for n in range(20)}
    model = fit_toxicity_model(spark, texts, [(n, 0) for n in texts])
    assert len(set(model.scores(pa.array([*texts.values(), INSULT, ""])))) == 1


def test_drops_toxic_documents_regardless_of_insult_position(spark, model):
    long_text = generate_text(1, 30_000)
    texts = [
        (1, long_text),
        (2, f"{long_text} ({INSULT.upper()})!"),
        (3, None),
        (3, None),
        (None, INSULT),
    ]
    docs = create_documents_df(spark, texts)
    filtered_df = toxicity.drop_toxic_documents(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 3, 3]


def test_edge_case_texts_score_low_and_duplicates_score_equally(
    awkward_docs, awkward, model
):
    actual = collect_by_id(toxicity.score(awkward_docs, model))
    assert actual.keys() == awkward.keys() and all(
        0 <= row["score"] < 0.3 for row in actual.values()
    )
    assert (
        actual[0]["score"] == actual[1]["score"]
        and actual[-5]["score"] == actual[6]["score"]
    )


def test_duplicate_toxic_texts_do_not_inflate_scores_of_benign_words(spark):
    benign_text = generate_text(1, 60, "vwxyz")
    texts = {n: generate_text(n, 40) + f" {INSULT}" * (n % 8 == 0) for n in range(400)}
    texts |= dict.fromkeys(range(400, 600), f"{benign_text} {INSULT}")
    model = fit_toxicity_model(
        spark, texts, [(n, int(INSULT in text)) for n, text in texts.items()]
    )
    assert model.scores(pa.array([benign_text]))[0] < 0.3


def test_predicts_non_toxic_without_training_labels(spark, no_docs):
    untrained = fit_toxicity_model(spark, {}, [])
    assert (
        toxicity.score(create_documents_df(spark, {1: INSULT}), untrained).first().score
        < 0.3
    )
    assert toxicity.score(no_docs, untrained).collect() == []


def test_held_out_precision_and_recall_meet_thresholds(spark, large_sample_dir):
    predictions_df = queries.toxicity_scores(spark, large_sample_dir).where("held_out")
    labeled_df = predictions_df.join(
        queries.read(spark, large_sample_dir, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = labeled_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.9
        and true_positives / actual_positives > 0.8
    )
