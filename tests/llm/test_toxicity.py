"""Test maximal segments against their definition, and toxicity scoring on held-out texts with synthetic insults."""

import random

import numpy as np
import pytest

from holdfast.llm import toxicity
from holdfast.llm.segments import maximal_segments
from holdfast.runtime import create_small_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

INSULTS = ("grobnik", "snarf", "blorgh")


def make_document_text(doc_id):
    words = generate_text(doc_id, 80).split()
    rng = random.Random(doc_id)
    for _ in range(4 * (doc_id % 5 == 0)):
        words[rng.randrange(80)] = rng.choice(INSULTS)
    return " ".join(words)


def labels(spark, rows):
    return create_small_table(spark, rows, "doc_id long, toxic int")


def assess_toxicity(docs, model):
    return [row[0] for row in docs.select(toxicity.assess(model)).collect()]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(100, 600)]
    rows += [
        (
            doc_id,
            "innocent " * 50
            + f"{make_document_text(0)} {generate_text(0, 900)} {doc_id}",
        )
        for doc_id in range(600, 1100, 5)
    ]
    edge_case_labels = [(1, 0), (2, None), (None, 1), (7, 0), (7, 0), (5, 9)]
    labels_df = labels(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + edge_case_labels
    )
    return toxicity.train(
        documents(spark, rows + EDGE_CASE_ROWS, clashing=True), labels_df
    )


@pytest.mark.parametrize("seed", range(40))
def test_maximal_segments_match_recursive_reference(seed):
    scores = random.Random(seed).choices([-3, -2, -1, 0, 1, 2], k=seed)

    def find_segments(low, high):
        # Break ties by earliest end, then latest start, so the segment has no zero-sum prefix or suffix.
        spans = [
            (-sum(scores[a:b]), b, -a)
            for a in range(low, high)
            for b in range(a + 1, high + 1)
        ]
        neg_score, end, neg_start = min(spans, default=(0, 0, 0))
        return (
            [
                *find_segments(low, -neg_start),
                (-neg_start, end, -neg_score),
                *find_segments(end, high),
            ]
            if neg_score < 0
            else []
        )

    assert [
        (s.first, s.end, s.score) for s in maximal_segments(np.array(scores))
    ] == find_segments(0, seed)


def test_classifies_held_out_documents(spark, model):
    results = assess_toxicity(
        documents(spark, [make_document_text(doc_id) for doc_id in range(2000, 2200)]),
        model,
    )
    assert [row.score >= 0.5 for row in results] == [
        doc_id % 5 == 0 for doc_id in range(2000, 2200)
    ]


def test_detects_all_toxic_passages_in_long_text(spark, model):
    first = "Grobnik, snarf! Blorgh"
    second = "SNARF blorgh the snarf"
    text = f"É {first}. {LONG_TEXT} {second}"
    [result] = assess_toxicity(documents(spark, [text]), model)
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        first,
        second,
    ]
    assert result.score > 0.9 and all(
        passage.p_value < 0.001 for passage in result.passages
    )


def test_near_duplicates_and_repeated_words_do_not_cause_false_positives(spark, model):
    assert (
        assess_toxicity(documents(spark, ["innocent innocent"]), model)[0].passages
        == []
    )


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    empty_model = toxicity.train(documents(spark, []), labels(spark, []))
    for fitted_model in (model, empty_model):
        results = assess_toxicity(make_edge_case_documents(spark), fitted_model)
        assert len(results) == len(EDGE_CASE_ROWS) and all(
            0 < row.score < 0.5 and not row.passages for row in results
        )
    assert assess_toxicity(documents(spark, []), model) == []
