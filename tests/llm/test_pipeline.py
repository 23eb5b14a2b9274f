"""Tests for the corpus pipeline stages, using synthetic documents with injected defects."""

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
OTHER_SYLLABLES = "eau oi que ment ré ç ai ou elle ier"


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, capsys
):
    clean_texts = {doc_id: generate_text(120, doc_id) for doc_id in range(10)}
    clean_texts |= {
        doc_id: generate_text(120, doc_id, OTHER_SYLLABLES) for doc_id in range(10, 20)
    }
    clean_texts |= {20: generate_text(5_000, 20), None: generate_text(120, 21)}
    passage = generate_text(60, 30)
    dirty_texts = {
        30: " ".join(str(number**3 % 9_973) for number in range(200)),
        31: clean_texts[0],
        32: f"{clean_texts[20]} more",
        33: f"{generate_text(100, 33)}\n{passage}",
        34: f"{passage} {generate_text(100, 34)}",
        35: passage,
    }
    texts = clean_texts | dirty_texts | dict(enumerate(EDGE_CASE_TEXTS, 40))
    labels = dict.fromkeys(range(10), "en") | dict.fromkeys(range(10, 20), "fr")
    rows = [
        (doc_id, text, labels.get(doc_id), None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[1]], DOCUMENT_SCHEMA).coalesce(2)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    corpus_pipeline.main([str(tmp_path), str(tmp_path / "stages")])
    *stages, pieces = (
        spark.read.parquet(str(tmp_path / "stages" / name))
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    remaining_dirty_ids = [
        {doc_id for (doc_id,) in values(stage, "doc_id")} - set(clean_texts)
        for stage in stages
    ]
    assert remaining_dirty_ids == [
        set(dirty_texts),
        {31, 32, 33, 34, 35},
        {33, 34, 35},
        {33, 34},
    ]
    expected = clean_texts | {
        33: f"{generate_text(100, 33)}\n",
        34: generate_text(100, 34),
    }
    actual = values(stages[-1], "doc_id", "text", "n_chars", "n_words")
    assert sorted(actual, key=str) == sorted(
        ((doc_id, text, len(text), "extra") for doc_id, text in expected.items()),
        key=str,
    )
    assert {doc_id for (doc_id,) in values(pieces, "doc_id")} == set(expected)
    assert f"substring_dedup {len(expected)}" in capsys.readouterr().out.splitlines()


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_by_quality, []),
        (corpus_pipeline.filter_by_language, [3, 3]),
        (corpus_pipeline.drop_near_duplicates, [2, 3]),
        (corpus_pipeline.cut_repeated_passages, [None, 2, 3, 3]),
        (corpus_pipeline.pack_sequences, [None, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_case_and_empty_input(spark, stage, kept):
    rows = [(None,) * 5, (2, "", "en", None, 0), *[(3, "twice", "en", "web", None)] * 2]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1)
    assert [doc_id for (doc_id,) in values(stage(spark, docs, ""), "doc_id")] == kept
    assert stage(spark, docs.limit(0), "").collect() == []
