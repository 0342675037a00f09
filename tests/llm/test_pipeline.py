from collections import Counter

import pytest

import corpus_pipeline
from ratewright.sources.storage import exists, stage
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    split_words,
)

# Synthetic placeholder for an insult.
TOXIC_WORD = "zzvile"


def write_tables(spark, folder, docs, marks):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, plain_ids):
    long_text = generate_text(-1000, 9000)
    passage = generate_text(-2000, 60)
    texts = {
        n: generate_text(n, 60) + f" {TOXIC_WORD}" * (n % 7 == 0) for n in range(300)
    }
    texts |= {
        301: long_text,
        302: f"{long_text} more",
        303: texts[1],
        304: None,
        305: "",
    }
    texts |= {
        306: f"{generate_text(306, 90)} {passage}",
        307: f"{passage}\n{generate_text(307, 90)}",
    }
    rows = [*texts.items(), (2, texts[2]), (None, "no id")]
    docs = create_documents_df(
        spark, rows, source=[("a", "b", None)[n % 3] for n in range(len(rows))]
    )
    write_tables(spark, tmp_path, docs, [(n, int(n % 7 == 0)) for n in range(250)])

    results = [docs]
    for _, transform in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(stage(transform(spark, results[-1], str(tmp_path))))
    _, non_toxic, doc_deduped, substring_deduped, mixed, packed = results

    non_toxic_ids = {
        doc_id for doc_id, text in texts.items() if TOXIC_WORD not in (text or "")
    }
    assert {row.doc_id for row in non_toxic.collect()} == non_toxic_ids | {None}
    assert collect_by_id(doc_deduped).keys() == non_toxic_ids - {302, 303, 305}
    deduped_texts = {
        doc_id: row["text"] for doc_id, row in collect_by_id(substring_deduped).items()
    }
    shortened = {307: texts[307].removeprefix(passage)}
    assert (
        deduped_texts
        == {doc_id: texts[doc_id] for doc_id in collect_by_id(doc_deduped)} | shortened
    )

    mixed, token_counts = mixed.collect(), Counter()
    target_words = 1.5 * sum(len(split_words(text)) for text in deduped_texts.values())
    assert (
        abs(sum(len(split_words(row.text)) for row in mixed) - target_words)
        < 0.005 * target_words
    )
    for piece in packed.collect():
        token_counts[piece.doc_id] += len(piece.ids) // 4
    for row in mixed:
        token_counts[row.doc_id] -= len(plain_ids(row.text))
    assert set(token_counts.values()) == {0}


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    write_tables(
        spark, tmp_path, create_documents_df(spark, {1: "a", 2: "b", 3: "c"}), []
    )
    staged_paths = []

    def drop_first(spark, docs, folder):
        filtered_df = stage(docs.where("doc_id > 1"))
        staged_paths.append(filtered_df.inputFiles()[0])
        return filtered_df

    def run_pipeline(condition):
        stages = [
            ("first", drop_first),
            ("last", lambda _, docs, __: docs.where(condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    with pytest.raises(Exception, match="stopped on purpose"):
        run_pipeline("assert_true(doc_id < 3, 'stopped on purpose') IS NULL")
    assert collect_by_id(run_pipeline("doc_id < 3")).keys() == {2}
    assert [exists(spark, path) for path in staged_paths] == [False]


def test_empty_input_returns_no_sequences(spark, tmp_path, no_docs):
    write_tables(spark, tmp_path, no_docs, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
