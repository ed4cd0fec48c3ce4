"""Tests for language identification. The example sentences are synthetic."""

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.corpora import DOCUMENTS_SCHEMA
from tests.support import assert_same_rows
from tieout.llm.language import (
    Landmarks,
    TrainingSettings,
    identify_languages,
    train_language_model,
)
from tieout.llm.queries import document_languages
from tieout.llm.texts import Texts

LABELLED_SCHEMA = "lang string, text string"
ENGLISH = "the weather is fine and the children are playing with their friends"
GERMAN = "das Wetter ist schön und die Kinder spielen mit ihren Freunden"
JAPANESE = "今日は天気が良くて子供たちは友達と遊んでいます"
EXAMPLES = [("en", ENGLISH), ("de", GERMAN), ("ja", JAPANESE)]


def spectrum(text):
    padded = f" {text.lower()} "
    return {padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)}


def test_kernel_counts_shared_ngrams():
    passages = [
        ENGLISH,
        GERMAN,
        JAPANESE,
        *filter(None, corpora.make_overlapping_texts(1, 110)),
    ]
    texts = [
        "",
        "A",
        "\x00\x00",
        JAPANESE * 3,
        corpora.random_text(1, 9000),
        *corpora.make_overlapping_texts(2, 70),
    ]
    landmarks = Landmarks.of(Texts.of(pa.array(passages)), 4)
    landmark_ngrams = list(map(spectrum, passages))
    expected = [
        [
            len(ngrams & other) / math.sqrt(len(ngrams) * len(other))
            for other in landmark_ngrams
        ]
        for ngrams in map(spectrum, texts)
    ]
    actual = np.concatenate(list(landmarks.kernels(Texts.of(pa.array(texts)))))
    np.testing.assert_allclose(actual, expected)


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(corpora.read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )


def test_handles_edge_cases_and_scores_full_text(frame):
    invalid_examples = [(None, GERMAN), ("xx", None), ("xx", "12 34")]
    model = train_language_model(
        frame(LABELLED_SCHEMA, *EXAMPLES * 2, *invalid_examples, ("de", GERMAN * 9000))
    )
    assert model.languages == ["de", "en", "ja"]
    expected = [
        (1, "THE CHILDREN", "en"),
        (1, "THE CHILDREN", "en"),
        (None, "die schönen Kinder", "de"),
        (2, "1 " * 700_000 + JAPANESE, "ja"),
        (3, None, "und"),
        (4, "", "und"),
        (5, "12 + 34 😀", "und"),
    ]
    result = identify_languages(
        frame(DOCUMENTS_SCHEMA, *[row[:2] for row in expected]), model
    )
    assert_same_rows(result.drop("score"), expected)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in result.collect())


def test_model_is_bounded_in_size_and_independent_of_partitioning(frame):
    labelled_docs = frame(
        LABELLED_SCHEMA,
        *[("ab"[i % 2], corpora.random_text(i, 50)) for i in range(200)],
    )
    settings = TrainingSettings(max_examples=40, n_landmarks=6, landmark_chars=30)
    model, repartitioned_model = (
        train_language_model(labelled_docs.repartition(n), settings) for n in (1, 5)
    )
    assert len(model.landmarks.norms) <= 6 and len(model.landmarks.ngrams) <= 6 * 32 * 4
    np.testing.assert_allclose(model.coefficients, repartitioned_model.coefficients)


def test_predicts_undetermined_without_training_examples(frame):
    model = train_language_model(frame(LABELLED_SCHEMA, (None, ENGLISH)))
    result = identify_languages(frame(DOCUMENTS_SCHEMA, (1, ENGLISH)), model)
    assert_same_rows(result, [(1, ENGLISH, "und", 0.0)])


def test_rejects_more_languages_than_landmarks(frame):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(
            frame(LABELLED_SCHEMA, *EXAMPLES), TrainingSettings(n_landmarks=2)
        )
