"""Test the maximum-entropy model's token counts, probability normalization and use of context."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import maxent
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    tokenize_text,
)
from tests.support import assert_rows

SMALL_TRAINING_CONFIG = maxent.TrainingConfig(
    hash_bits=14, mixings=2, shard_tokens=15_000
)


def generate_patterned_text(seed):
    """Generate text in which the token after each filler depends only on the token two positions back."""
    rng = random.Random(seed)
    topics = rng.choices("abcdef", k=30)
    return " ".join(
        f"open{topic} filler{rng.randrange(20)} close{topic}" for topic in topics
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [generate_patterned_text(seed) for seed in range(600)])


@pytest.fixture(scope="module")
def model(corpus):
    return maxent.train(corpus, SMALL_TRAINING_CONFIG)


def test_ngrams_and_skipgrams_predict_held_out_text(spark, model):
    held_out_text = generate_patterned_text("unseen")
    corrupted_text = (
        held_out_text.translate(str.maketrans("ab", "ba"))
        .replace("opena", "openc")
        .replace("openb", "opend")
    )
    held_out_row, corrupted_row = (
        maxent.score(documents(spark, [held_out_text, corrupted_text]), model)
        .orderBy("doc_id")
        .collect()
    )
    optimal_score = -30 * math.log10(6 * 20)
    assert (
        held_out_row.base_score
        < 1.9 * optimal_score
        < 1.35 * optimal_score
        < held_out_row.score
        < optimal_score
    )
    assert corrupted_row.score < held_out_row.score - 5


def test_output_probabilities_sum_to_one_for_any_history(model):
    _, _, hashes = model.network.examples(pa.array(["opena filler3 never-seen"]))
    outputs = np.arange(maxent.WIDTH**2)
    for history in hashes.T:
        levels = model.network.softmaxes(
            outputs, np.repeat(history[:, None], len(outputs), axis=1)
        )
        assert math.prod(
            probs[target_index] for _, probs, target_index in levels
        ).sum() == pytest.approx(1, abs=1e-5)


def test_model_is_independent_of_partitioning(corpus, model):
    retrained_model = maxent.train(corpus.repartition(5), SMALL_TRAINING_CONFIG)
    np.testing.assert_allclose(
        retrained_model.network.weights, model.network.weights, atol=1e-6
    )


def test_token_counts_are_exact_for_edge_case_rows(spark):
    counts = Counter(
        token for _, text, _ in EDGE_CASE_ROWS[3:] for token in tokenize_text(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens),
        )
        for doc_id, text, _ in [
            *dict.fromkeys(EDGE_CASE_ROWS),
            (99, "one Unknown", None),
        ]
        for tokens in [tokenize_text(text)]
    ]
    model = maxent.train(
        documents(spark, EDGE_CASE_ROWS[3:], clashing=True), SMALL_TRAINING_CONFIG
    )
    scores_df = maxent.score(
        make_edge_case_documents(spark).union(
            documents(spark, [(99, "one Unknown")], clashing=True)
        ),
        model,
    )
    scores_df = scores_df.orderBy("base_score").checkpoint()
    assert_rows(scores_df.drop("score"), sorted(expected, key=lambda row: row[-1]))
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_handles_empty_input(spark):
    model = maxent.train(documents(spark, []), SMALL_TRAINING_CONFIG)
    assert maxent.score(documents(spark, []), model).count() == 0
    [row] = maxent.score(documents(spark, ["two words"]), model).collect()
    assert row == (0, 3, 0, 0.0, pytest.approx(-3 * math.log10(maxent.WIDTH**2)))
