"""Tests for language identification, evaluated on held-out documents."""

import zlib

import pytest

from pitchflow.llm import language, queries
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns
from tests.support import collect_records, values

# Synthetic syllables for three closely related languages and an unrelated one.
SYLLABLES = {
    "da": "en er at og det sk ø æ ikke gt",
    "no": "en er at og det sk ø kj ikke tt",
    "sv": "en er at och det sk ö ä inte tt",
    "xx": "wa mbu zi ki ngo ya ku ha",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (label, generate_text(60, seed, syllables))
        for label, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    rows += [(None, "no label"), ("zz", None), ("zz", "12 34"), *[rows[0]] * 100]
    return language.train(
        with_conflicting_columns(
            spark.createDataFrame(rows, "lang string, text string")
        ),
        30,
    )


def test_held_out_accuracy_on_the_sample(spark, sample_dir, sample_docs):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_docs}
    rows = collect_records(queries.document_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_classifies_by_family_then_one_vs_one_within_family(model):
    assert model.families.names == ("germanic", "xx")
    assert model.languages["germanic"].names == ("da", "no", "sv")
    assert model.languages["germanic"].weights.shape[1] == 3
    for label, syllables in SYLLABLES.items():
        assert {
            model.predict(generate_text(30, seed, syllables))[1]
            for seed in range(100, 130)
        } == {label}


def test_handles_edge_case_rows(spark, model):
    swedish = generate_text(150_000, 1, SYLLABLES["sv"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ½ 🙂"),
        (4, "Καλημέρα κόσμε"),
        (None, swedish),
        (None, swedish),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    predictions = values(
        language.identify_language(docs, model), "doc_id", "lang_pred", "score"
    )
    assert predictions[0] == predictions[1] and predictions[0][1] == "sv"
    assert predictions[2:5] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    assert predictions[5][1] in SYLLABLES and predictions[5][2] < language.MIN_SCORE
    assert (
        values(language.filter_identified(docs, model), "doc_id", "score")
        == [(None, "extra")] * 2
    )
    assert (
        language.identify_language(make_documents_df(spark, []), model).collect() == []
    )


@pytest.mark.parametrize("labels", [("da", "xx"), ("da", "sv"), ("da", "sv", "xx")])
def test_drops_unknown_languages_even_with_a_single_class_classifier(spark, labels):
    training_rows = [
        (label, generate_text(60, seed, SYLLABLES[label]))
        for label in labels
        for seed in range(20)
    ]
    unlabelled_rows = [
        (None, generate_text(60, 100, SYLLABLES[label])) for label in labels
    ]
    # Synthetic words in three scripts that do not occur in the training data.
    unknown_script_rows = [
        (None, generate_text(60, 1, syllables))
        for syllables in ("κα λη μέ ρα κό", "по го да се ня", "今 天 气 很 好")
    ]
    docs = spark.createDataFrame(
        [*training_rows, *unlabelled_rows, *unknown_script_rows],
        "lang string, text string",
    ).coalesce(2)
    assert set(values(language.filter_identified(docs, language.train(docs)))) == {
        *training_rows,
        *unlabelled_rows,
    }


def test_training_on_zero_or_one_language(spark):
    labelled = spark.createDataFrame([("en", "some words")], "lang string, text string")
    assert language.train(labelled).predict("anything") == ("germanic", "en", 1.0)
    empty_model = language.train(labelled.limit(0))
    assert empty_model.predict("anything") == (None, "und", 0.0)
    assert values(
        language.filter_identified(
            make_documents_df(spark, [(1, "a"), (2, "1"), (3, None)]), empty_model
        )
    ) == [(1, "a")]
