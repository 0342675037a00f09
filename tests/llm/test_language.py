from itertools import pairwise

import numpy as np
import pytest

from ratewright.llm import language, queries
from ratewright.llm.viterbi import decode_labels
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text

# Synthetic languages: two share the Latin script, and two have their own scripts.
ALPHABETS = {
    "aa": "aeiklmnst",
    "bb": "aoubdgrzt",
    "cy": "абвгдежзи",
    "zh": "山水火木金土日月人",
}


@pytest.fixture(scope="module")
def model(spark):
    labels = [*ALPHABETS] * 10 + ["aa", None]
    texts = {
        i: generate_text(i, 150, ALPHABETS.get(label, "xyz"))
        for i, label in enumerate(labels)
    }
    return language.fit(create_documents_df(spark, texts, lang=labels))


def compute_best_path_score(scores, penalty):
    path_scores = np.zeros(len(scores))
    for step_scores in scores.T:
        path_scores = np.maximum(path_scores, path_scores.max() - penalty) + step_scores
    return path_scores.max()


@pytest.mark.parametrize("penalty", [0, 3, 25, 400])
def test_decoded_path_score_matches_reference_viterbi(penalty):
    rng = np.random.default_rng(penalty)
    scores = -rng.integers(0, 9, (3, 3000), dtype=np.int32) * (rng.random(3000) < 0.7)
    boundaries = [0, 1, 2, 64, 129, 700, 3000]
    labels = decode_labels(scores, np.isin(np.arange(3000), boundaries), penalty)
    for start, stop in pairwise(boundaries):
        path = labels[start:stop]
        n_switches = np.count_nonzero(np.diff(path))
        path_score = scores[path, np.arange(start, stop)].sum() - penalty * n_switches
        assert path_score == compute_best_path_score(scores[:, start:stop], penalty)


def test_splits_mixed_text_into_spans_but_ignores_single_foreign_word(spark, model):
    parts = [
        generate_text(90, 30, ALPHABETS["aa"]),
        generate_text(91, 80, ALPHABETS["bb"]),
        "где",
    ]
    mixed_text = " ".join(parts)
    noisy_text = f"{parts[0]} {generate_text(93, 1, ALPHABETS['bb'])} {parts[0]}"
    texts = {1: mixed_text, 2: noisy_text.upper(), 3: "山水火木，金土。", 4: "ελληνικά"}
    predictions = collect_by_id(
        language.detect_languages(create_documents_df(spark, texts), model)
    )
    spans = predictions[1]["spans"]
    assert [span["lang"] for span in spans] == ["aa", "bb", "cy"]
    assert [mixed_text[span["start"] : span["stop"]] for span in spans] == parts
    assert predictions[1]["lang_pred"] == "bb" and 0.5 < predictions[1]["score"] < 0.9
    assert predictions[2]["spans"] == [
        {"start": 0, "stop": len(noisy_text), "lang": "aa"}
    ]
    assert (predictions[3]["lang_pred"], predictions[3]["score"]) == ("zh", 1)
    assert predictions[4]["lang_pred"] in ALPHABETS


def test_only_texts_without_letters_are_undetermined(awkward_docs, awkward, model):
    predictions = collect_by_id(language.detect_languages(awkward_docs, model))
    for doc_id, text in awkward.items():
        has_letter = any(map(str.isalpha, text or ""))
        assert predictions[doc_id]["lang_pred"] in (
            ALPHABETS if has_letter else ["und"]
        )
        assert 0 <= predictions[doc_id]["score"] <= has_letter


def test_labels_every_row_with_null_or_duplicate_id_and_no_words(spark, model):
    predictions = language.detect_languages(
        create_documents_df(spark, [(None, None), (1, "?"), (1, "?")]), model
    )
    assert (
        predictions.select("lang_pred", "score", "spans").collect()
        == [("und", 0, [])] * 3
    )


def test_untrained_model_predicts_undetermined(spark, no_docs):
    untrained = language.fit(no_docs)
    assert (
        language.detect_languages(create_documents_df(spark, {1: "word"}), untrained)
        .first()
        .lang_pred
        == "und"
    )
    assert language.detect_languages(no_docs, untrained).collect() == []


def test_held_out_accuracy_exceeds_98_percent(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).where("held_out")
    with_labels = predictions.join(
        queries.read(spark, sample_dir, "documents"), "doc_id"
    )
    count, accuracy = with_labels.selectExpr(
        "count(*)", "avg(INT(lang_pred = lang))"
    ).first()
    assert count > 250 and accuracy > 0.98
