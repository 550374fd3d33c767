"""Test Kneser-Ney perplexities against a recursive reference model, and the quality thresholds derived from them."""

import math
import random
from collections import Counter, defaultdict

import pytest

from holdfast.llm import kneser_ney, quality
from holdfast.runtime import create_small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    tokenize_text,
)
from tests.support import assert_rows


def generate_zipfian_text(seed, num_words=40):
    return " ".join(
        f"w{int(random.Random(f'{seed} {i}').paretovariate(0.6))}"
        for i in range(num_words)
    )


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            self.discounts[n] = [
                0,
                *(
                    k - (k + 1) * ratio * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                ),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = ["start"] * (self.order - 1) + tokenize_text(text)
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        next_word_counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not next_word_counts:
            return lower_order_prob
        word_discounts = {
            word: self.discounts[len(ngram)][min(count, 3)]
            for word, count in next_word_counts.items()
        }
        discounted_count = next_word_counts.get(ngram[-1], 0) - word_discounts.get(
            ngram[-1], 0
        )
        return (
            discounted_count + sum(word_discounts.values()) * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.ngrams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))


@pytest.mark.parametrize(("order", "directory_slots"), [(1, 1 << 20), (3, 64), (4, 1)])
def test_perplexities_match_reference_across_directory_sizes(
    spark, order, directory_slots
):
    train_texts = [generate_zipfian_text(seed) for seed in range(120)] + [None, "W1"]
    texts = [generate_zipfian_text(seed) for seed in range(115, 130)] + [
        "",
        None,
        "never seen w1 w1",
        "w1 " * 3000,
    ]
    model = kneser_ney.train(documents(spark, train_texts), order)
    reference = ReferenceNgramModel(train_texts, order)
    docs = documents(spark, [*enumerate(texts), (9, texts[9])])
    expected = [
        (doc_id, "en", len(tokenize_text(text)), reference.perplexity(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(kneser_ney.compute_perplexities(docs, model, directory_slots), expected)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 60, "de")
                if doc_id % 2
                else generate_zipfian_text(doc_id)
            ),
        )
        for doc_id in range(100, 400)
    ]
    labels = [
        *((doc_id, 1) for doc_id, _ in rows),
        (1, 1),
        (7, 1),
        (7, 1),
        (None, 1),
        (5, None),
        (2**63 - 1, 0),
    ]
    return quality.train(
        documents(spark, rows + EDGE_CASE_ROWS, True),
        create_small_table(spark, labels, "doc_id long, quality int"),
    )


def test_rejects_low_quality_documents_using_per_language_thresholds(spark, model):
    # Simulate low-quality text by appending symbols to the words.
    texts = {
        "en": [generate_zipfian_text(f"new {doc_id}", 200) for doc_id in range(20)],
        "de": [generate_text(doc_id, 60, "de") for doc_id in range(20)],
    }
    rows = [
        (doc_id, text.replace(" ", "$$$ ") if doc_id < 2 else text, lang)
        for lang, lang_texts in texts.items()
        for doc_id, text in enumerate(lang_texts)
    ]
    predictions = quality.classify(documents(spark, rows), model).collect()
    assert len(predictions) == 40 and all(
        row.keep == (row.doc_id >= 2) for row in predictions
    )
    thresholds = {
        lang: max(
            row.perplexity for row in predictions if row.keep and row.lang == lang
        )
        for lang in texts
    }
    assert {(row.lang, row.threshold) for row in predictions} == set(thresholds.items())
    assert thresholds["de"] > 5 * thresholds["en"]


def test_classifies_edge_case_rows_and_tied_perplexities(spark, model):
    tied_docs = documents(
        spark, [(doc_id, "w1 w2", "tied") for doc_id in range(20, 40)], clashing=True
    )
    predictions_df = quality.classify(
        make_edge_case_documents(spark).union(tied_docs), model
    )
    expected = [
        (doc_id, lang, doc_id not in (1, 2, 3))
        for doc_id, _, lang in dict.fromkeys(EDGE_CASE_ROWS)
    ]
    assert_rows(
        predictions_df.select("doc_id", "lang", "keep"),
        expected + [(doc_id, "tied", True) for doc_id in range(20, 40)],
    )


def test_handles_empty_tables(spark, model):
    assert quality.classify(documents(spark, []), model).count() == 0
    empty_model = quality.train(
        documents(spark, []), create_small_table(spark, [], "doc_id long, quality int")
    )
    assert_rows(
        quality.classify(documents(spark, ["any text"]), empty_model),
        [(0, "en", 3, 1.0, 1.0, True)],
    )
