from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.llm.corpus import documents, supplied
from varitide.llm import queries
from varitide.llm.language_id import (
    drop_rejected,
    fit_language_model,
    identify_languages,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def rows(data_root) -> list[tuple]:
    return supplied(data_root, "documents", "doc_id", "text", "lang")


@pytest.fixture(scope="module")
def model(spark, rows):
    invalid_rows = [(None, None, "xx"), (1, "123", "xx"), (2, "no label", None)]
    return fit_language_model(
        documents(spark, rows[:700] + invalid_rows, LABELLED_SCHEMA)
    )


def test_document_languages_query_held_out_accuracy(spark, data_root, rows):
    predictions = sorted(
        collect_rows(queries.document_languages(spark, f"{data_root}/sf0.01"))
    )
    assert [row[:2] for row in predictions] == [
        (i, zlib.crc32(b"%d" % i) % 5 == 0) for i, *_ in rows
    ]
    assert (
        np.mean([pred[2] == row[2] for pred, row in zip(predictions, rows) if pred[1]])
        > 0.98
    )
    assert all(0 < row[3] <= 1 for row in predictions)
    assert np.mean([row[4] for row in predictions]) < 0.01


def test_single_word_scores_are_calibrated(spark, rows, model):
    labelled_words = [
        (lang, word) for _, text, lang in rows[700:] for word in text.split()[30:40]
    ]
    docs_df = documents(
        spark,
        [(n, word) for n, (_, word) in enumerate(labelled_words) if word.isalpha()],
    )
    predictions = collect_rows(identify_languages(docs_df, model))
    is_correct = np.array(
        [labelled_words[n][0] == language for n, language, _, _ in predictions]
    )
    scores, is_rejected = (
        np.array([row[index] for row in predictions]) for index in (2, 3)
    )
    assert abs(scores.mean() - is_correct.mean()) < 0.05
    assert is_correct[~is_rejected].mean() > is_correct[is_rejected].mean() + 0.2


def test_handles_edge_case_texts(spark, rows, model):
    english, german = (
        max((t for _, t, lang in rows if lang == x), key=len) for x in ("en", "de")
    )
    # This text starts in English but is mostly German, so scoring only a prefix would mislabel it.
    long_text = english[:5000] + german * (1_000_000 // len(german))
    texts = [
        None,
        "",
        " \n",
        "12 + 3 = 15 🧪",
        "Съешь ещё этих булок",
        long_text,
        english,
        english,
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    predictions = [
        row[1:] for row in sorted(collect_rows(identify_languages(docs_df, model)))
    ]
    assert model.languages == ("de", "en", "es", "fr")
    assert predictions[:4] == [("und", 0.0, True)] * 4
    assert predictions[4][0] in model.languages and predictions[4][2]
    assert [row[::2] for row in predictions[5:]] == [
        ("de", False),
        ("en", False),
        ("en", False),
    ]
    assert (
        sorted(collect_rows(drop_rejected(docs_df, model)))
        == sorted(collect_rows(docs_df))[5:]
    )


def test_model_does_not_depend_on_ids_or_partitioning(spark, rows):
    docs_df = documents(spark, rows, LABELLED_SCHEMA)
    repartitioned_df = docs_df.drop("doc_id").repartition(7)
    first_model, second_model = (
        fit_language_model(df, sample_size=100) for df in (docs_df, repartitioned_df)
    )
    assert np.array_equal(first_model.weights, second_model.weights)


def test_predicts_undetermined_without_training_data(spark):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).count() == 0
    result_df = identify_languages(documents(spark, [(None, "word")]), model)
    assert collect_rows(result_df) == [(None, "und", 0.0, True)]


def test_trains_on_single_labelled_text(spark):
    docs_df = documents(spark, [(1, "just this", "en")] * 2, LABELLED_SCHEMA)
    assert (
        collect_rows(identify_languages(docs_df, fit_language_model(docs_df)))
        == [(1, "en", 1, False)] * 2
    )
