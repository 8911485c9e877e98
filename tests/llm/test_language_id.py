"""Tests for language identification: error-correcting codes, decoding and held-out accuracy."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from tests.compare import collect_by_key
from tests.llm.samples import (
    create_documents_df,
    create_df,
    random_words,
    with_conflicting_columns,
)
from watchmill.llm import language_id, queries
from watchmill.llm.language_id import LanguageModel, build_codebook

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_model(codebook: np.ndarray, reliability: np.ndarray) -> LanguageModel:
    return LanguageModel(
        np.arange(len(codebook)).astype(str), codebook, reliability, np.empty(0)
    )


@pytest.mark.parametrize(
    ("languages", "wrong_bits"), [(2, 0), (4, 1), (6, 7), (9, 6), (200, 10)]
)
def test_decoding_corrects_bit_errors(languages, wrong_bits):
    codebook = build_codebook(languages)
    flips = np.where(
        np.arange(codebook.shape[1]) < wrong_bits, -1, np.ones_like(codebook)
    )
    margins = 4 * codebook * np.random.default_rng(0).permuted(flips, axis=1)
    probabilities = make_model(codebook, np.ones_like(codebook)).probabilities(margins)
    assert probabilities.argmax(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codebook = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([[2.0, -3.0]])
    assert make_model(codebook, np.ones((2, 2))).probabilities(margins).argmax() == 1
    assert (
        make_model(codebook, np.array([[9, 3], [9, 3]])).probabilities(margins).argmax()
        == 0
    )


def test_identifies_synthetic_languages_from_full_text(spark, tmp_path):
    rng = random.Random(14)
    letters = "abcdefghijklmnopqrstuvwxyzäéñж"
    alphabets = {f"l{n}": "".join(rng.sample(letters, 9)) for n in range(8)}

    def generate_text(language: str, n_words: int) -> str:
        return " ".join(random_words(rng, n_words, alphabets[language]))

    rows = [
        (doc_id, generate_text(language, 30), language)
        for doc_id, language in enumerate([*alphabets] * 60)
    ]
    rows += [
        (-1, None, "l0"),
        (-2, "123", "digits"),
        (-3, "abc", None),
        (None, "abc", "l1"),
    ]
    train_df = with_conflicting_columns(
        create_df(spark, rows + rows[:1] * 300, LABELLED_SCHEMA)
    )
    language_id.fit_languages(train_df, texts_per_language=40).save(
        spark, f"{tmp_path}/model"
    )
    model = LanguageModel.load(spark, f"{tmp_path}/model")
    assert model.languages.tolist() == list(alphabets)

    cases = [
        (generate_text(language, 8).upper(), language) for language in [*alphabets] * 10
    ]
    cases += [(f"{generate_text('l0', 2000)} {generate_text('l1', 100_000)}", "l1")]
    cases += [(None, "und"), ("", "und"), ("12 ?! 😀", "und")]
    docs = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)] * 2
    )
    predictions = sorted(language_id.identify_languages(docs, model).collect())
    assert predictions[::2] == predictions[1::2]
    assert [row.lang_pred for row in predictions[::2]] == [
        language for _, language in cases
    ]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )
    unknown_prediction = language_id.identify_languages(
        create_documents_df(spark, [(1, "ω")]), model
    ).first()
    assert unknown_prediction.ambiguous and not predictions[0].ambiguous


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "abc", "xx")], ("xx", 1))]
)
def test_model_with_fewer_than_two_languages_predicts_constant_label(
    spark, rows, expected
):
    model = language_id.fit_languages(create_df(spark, rows, LABELLED_SCHEMA))
    predictions = language_id.identify_languages(
        create_documents_df(spark, [(1, "words")]), model
    )
    assert collect_by_key(predictions, "doc_id", "lang_pred", "score") == {1: expected}
    assert (
        language_id.identify_languages(create_documents_df(spark, []), model).collect()
        == []
    )


def test_accuracy_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    true_labels = collect_by_key(
        queries.table(spark, data_dir, "documents"), "doc_id", "lang"
    )
    predictions = queries.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
