"""Tests for language identification: held-out accuracy and prediction rejection."""

import zlib

import numpy as np
import pytest

from holdfast.llm import jobs, language, subwords
from holdfast.operators.reshape import create_local_dataframe
from tests.llm.corpus import make_documents_df, load_sample_rows
from tests.samples import write_tables

SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(row["lang"], row["text"]) for row in load_sample_rows("documents")]
    return language.fit_identifier(
        create_local_dataframe(spark, [*rows, (None, "x"), ("xx", None)], SCHEMA)
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    rows = load_sample_rows("documents", "sf0.01")
    true_labels = {row["doc_id"]: row["lang"] for row in rows}
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in held_out_ids else row
        for row in rows
    ]
    predictions = jobs.identify_languages(
        spark, write_tables(tmp_path, documents=masked_rows)
    ).collect()

    held_out_rows = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(rows)
        and {row.doc_id for row in held_out_rows} == held_out_ids
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out_rows])
        > 0.98
    )
    assert np.mean([row.rejected for row in held_out_rows]) < 0.02
    assert all(0 <= row.score <= 1 for row in predictions)


def test_single_word_scores_are_calibrated_and_rejection_improves_accuracy(model):
    rows = load_sample_rows("documents", "sf0.1")[5_000:7_000]
    labels, scores, rejected = model.predict([row["text"].split()[-1] for row in rows])
    is_correct = labels == np.array([row["lang"] for row in rows])
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.08)
    assert is_correct[~rejected].mean() > is_correct[rejected].mean() + 0.15


def test_rejection_rate_is_robust_to_label_noise_and_shared_passages():
    rows = load_sample_rows("documents", "sf0.01")
    texts_by_lang = {"de": [], "en": [], "es": [], "fr": []}
    for i, row in enumerate(rows[:600]):
        label = "en" if i % 20 == 0 else row["lang"]
        texts_by_lang[label].append(f"{rows[0]['text'][:150]} {row['text']}")
    model = subwords.fit(texts_by_lang, subwords.TrainingConfig())
    _, _, rejected = model.predict([row["text"] for row in rows[600:]])
    assert rejected.mean() < 0.03


def test_predict_language_handles_edge_case_texts(spark, model):
    german = next(
        row["text"] for row in load_sample_rows("documents") if row["lang"] == "de"
    )
    english = next(
        row["text"] for row in load_sample_rows("documents") if row["lang"] == "en"
    )
    mostly_german = english + german * (300_000 // len(german))
    texts = [None, "", "12 + 34 ½", "Это текст на другом языке, " * 9, mostly_german]
    rows = [*enumerate(texts), (None, german), (None, german)]
    predictions = language.predict_language(
        make_documents_df(spark, rows), model
    ).collect()

    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    assert {(row.lang_pred, row.score, row.rejected) for row in predictions[:3]} == {
        ("und", 0, True)
    }
    assert predictions[3].lang_pred in model.labels and predictions[3].rejected
    assert {(row.lang_pred, row.rejected) for row in predictions[4:]} == {("de", False)}
    assert predictions[5] == predictions[6]


def test_subword_buckets_are_independent_of_chunk_size(monkeypatch):
    text = "Ein Wort, noch ein längeres Wort!"
    expected = np.hstack(list(subwords.subword_buckets(text, 16)))
    monkeypatch.setattr(subwords, "CHARS_AT_ONCE", 5)
    assert (
        np.hstack(list(subwords.subword_buckets(text.upper(), 16))) == expected
    ).all()


def test_training_sample_respects_limits_and_includes_rare_language(spark, monkeypatch):
    monkeypatch.setattr(subwords, "fit", lambda texts, _: texts)
    rows = [("en", f"common {i:03}") for i in range(900)] + [("eu", "rare text!")] * 3
    limits = language.SampleLimits(texts=20, chars=100)
    texts_by_lang = language.fit_identifier(
        create_local_dataframe(spark, rows, SCHEMA), limits
    )
    assert texts_by_lang["eu"] == ["rare text!"] and len(texts_by_lang["en"]) == 9


@pytest.mark.parametrize("seed", range(4))
def test_long_texts_in_one_language_do_not_exhaust_sample_budget(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(subwords, "fit", lambda texts, _: texts)
    rows = [("en", f"{i:03}".ljust(100, "x")) for i in range(30)] + [("en", "short")]
    rows += [("de", "kurzer Text"), ("fr", "texte court")]
    labelled_df = create_local_dataframe(spark, rows, SCHEMA)
    limits = language.SampleLimits(texts=50, chars=100)
    texts_by_lang = language.fit_identifier(
        labelled_df, limits, subwords.TrainingConfig(seed=seed)
    )
    assert texts_by_lang == {
        "de": ["kurzer Text"],
        "en": ["short"],
        "fr": ["texte court"],
    }


def test_predicts_undetermined_without_training_labels(spark):
    assert language.fit_identifier(create_local_dataframe(spark, [], SCHEMA)) is None
    assert (
        language.predict_language(make_documents_df(spark, [(1, "text")]), None)
        .first()
        .lang_pred
        == "und"
    )
    assert language.predict_language(make_documents_df(spark, []), None).isEmpty()
