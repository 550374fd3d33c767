"""Test string-kernel language identification against the kernel definition and on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import language
from holdfast.llm.documents import bounded_sample
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, collect_rows

LANGUAGES = ("de", "en", "ru")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 60, lang), lang)
        for doc_id, lang in enumerate(["en"] * 400 + ["de", "ru"] * 30)
    ]
    return language.train(
        documents(spark, rows + EDGE_CASE_ROWS, clashing=True),
        texts_per_language=50,
        landmarks=30,
    )


def identify_languages(docs_df, model):
    return docs_df.select(
        "doc_id", language.identify_language(model).alias("found")
    ).select("doc_id", "found.*")


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["Banana, bandana!", "ba  NAN 7 a", "жук ba", "b"]
    spectrum = language.SpectrumKernel(2, 4, 21)
    normalized_texts = [" banana bandana ", " ba nan a ", " жук ba ", " b "]
    ngram_sets = [
        {text[pos : pos + n] for n in (2, 3, 4) for pos in range(len(text) - n + 1)}
        for text in normalized_texts
    ]
    presence = spectrum.presence(pa.array(texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    np.testing.assert_allclose(
        language.Landmarks(presence, spectrum).kernel(presence), expected
    )


def test_fit_matches_exact_kernel_ridge_when_all_texts_are_landmarks(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 20, LANGUAGES[doc_id % 3]),
            LANGUAGES[doc_id % 3],
        )
        for doc_id in range(18)
    ]
    model = language.train(documents(spark, rows), ridge=0.3)
    train_features = model.spectrum.presence(pa.array([row[1] for row in rows]))
    test_texts = pa.array([generate_text("new", 15)])
    landmarks = language.Landmarks(train_features, model.spectrum)
    targets = [[1 if lang == label else -1 for label in LANGUAGES] for *_, lang in rows]
    dual_coefs = np.linalg.solve(
        landmarks.kernel(train_features) + 0.3 * np.eye(18), targets
    )
    np.testing.assert_allclose(
        model.outputs(test_texts),
        landmarks.kernel(model.spectrum.presence(test_texts)) @ dual_coefs,
        atol=1e-5,
    )


def test_classifies_held_out_texts_using_all_words(spark, model):
    rows = [
        (
            doc_id,
            generate_text(f"new {doc_id}", 6, LANGUAGES[doc_id % 3]),
            LANGUAGES[doc_id % 3],
        )
        for doc_id in range(90)
    ]
    rows.append((90, "the " * 5000 + generate_text(90, 300, "de"), "de"))
    predictions_df = identify_languages(documents(spark, rows), model).filter(
        "score BETWEEN 0.9 AND 1"
    )
    assert_rows(
        predictions_df.select("doc_id", "lang"),
        [(doc_id, lang) for doc_id, _, lang in rows],
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    assert_rows(
        identify_languages(make_edge_case_documents(spark), model).filter(
            "lang = 'und'"
        ),
        [(n, "und", 0.0) for n in (1, 2, 3, 4)],
    )
    rows = [*EDGE_CASE_ROWS[:4], (0, "日本語の文章です"), *EDGE_CASE_ROWS[6:]]
    filtered_df = language.filter_by_language_score(
        documents(spark, rows, clashing=True), model
    )
    assert_rows(
        filtered_df, collect_rows(documents(spark, EDGE_CASE_ROWS[6:], clashing=True))
    )


def test_model_trained_on_empty_input_keeps_texts_with_letters(spark):
    model = language.train(documents(spark, []))
    assert_rows(
        identify_languages(documents(spark, ["word"]), model), [(0, "und", 0.0)]
    )
    assert_rows(
        language.filter_by_language_score(
            documents(spark, ["word", "1", None]), model
        ).select("text"),
        [("word",)],
    )


def test_sample_is_bounded_per_group_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "IF(id < 7, 'rare', 'common') AS lang", "IF(id % 3 = 0, 0, id) AS text"
    )
    sample_df = bounded_sample(df, 40, ["lang"])
    assert_rows(sample_df.groupBy("lang").count(), [("common", 40), ("rare", 5)])
    assert_rows(
        bounded_sample(df.repartition(3), 40, ["lang"]), collect_rows(sample_df)
    )
