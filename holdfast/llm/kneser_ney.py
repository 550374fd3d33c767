"""An interpolated modified Kneser-Ney language model (Chen and Goodman 1998), stored as a sharded table.

    P(w | h) = (c(hw) - D(c(hw))) / c(h) + gamma(h) P(w | h without its first word)

The highest order uses raw counts, and lower orders use continuation counts (the number of distinct words
preceding an n-gram). Unigrams back off to a uniform distribution over the vocabulary plus one unknown word.

ln P(w | h) decomposes into a backoff weight, ln gamma, for each observed suffix of h and a gain for each
observed suffix of hw. Each n-gram thus has a single weight, and a document's log-probability is the sum
of its n-gram weights, in any order. Scoring therefore takes one join and one aggregation.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import Ragged
from holdfast.llm.batches import pieces
from holdfast.llm.lookup import DIRECTORY_SLOTS, sum_weights
from holdfast.llm.staging import stage_result, working_tables
from holdfast.llm.text import (
    END,
    START,
    extend_ngram_key,
    extended_column,
    tokenize_whitespace,
)

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class Model:
    """An n-gram table (``key``, ``weight``, ``frequency``) and the log-probability of an unknown unigram."""

    order: int
    weights: DataFrame
    unknown: float


def train(docs: DataFrame, order: int = 3) -> Model:
    """Train an unpruned model on ``text``, split by ``text.tokenize_whitespace`` with an end token appended.

    Null or empty texts contribute only the end token, and duplicate rows are each counted. With empty
    input, every word is out of vocabulary and every perplexity is 1.
    """
    if order < 1:
        raise ValueError("the order must be positive")
    # w0 is the predicted word, w1 the one before it, and so on.
    words = [f"w{lag}" for lag in range(order)]
    tokens = docs.select("text").mapInArrow(
        partial(_extract_ngrams, words), ", ".join(f"{word} long" for word in words)
    )
    with working_tables(docs.sparkSession) as materialize:
        counts = {
            order: materialize(
                tokens.groupBy(words).count().withColumn("frequency", F.col("count"))
            )
        }
        for n in range(order - 1, 0, -1):
            grouped = counts[n + 1].groupBy(words[:n])
            counts[n] = materialize(
                grouped.agg(
                    F.count("*").alias("count"), F.sum("frequency").alias("frequency")
                )
            )

        unigrams = counts[1].withColumn("discount", _discount(counts[1]))
        total, discount_mass, vocab_size = unigrams.agg(
            F.sum("count"), F.sum("discount"), F.count("*")
        ).first()
        total, discount_mass, uniform_prob = (
            total or 1,
            discount_mass or 1,
            1 / (vocab_size + 1),
        )
        estimates = _interpolate_probabilities(
            unigrams, words[:1], F.lit(total), F.lit(discount_mass), F.lit(uniform_prob)
        )
        lower_terms = []
        for n in range(2, order + 1):
            lower_terms.append(
                _select_ngram_weights(
                    estimates, words[: n - 1], F.col("gain"), F.col("frequency")
                )
            )
            ngrams = counts[n].withColumn("discount", _discount(counts[n]))
            sums = F.sum("count").alias("total"), F.sum("discount").alias("freed")
            contexts = materialize(
                ngrams.groupBy(words[1:n]).agg(*sums, F.sum("frequency").alias("uses"))
            )
            lower_terms.append(
                _select_ngram_weights(
                    contexts, words[1:n], F.expr("ln(freed / total)"), F.col("uses")
                )
            )
            lower_probs = estimates.select(
                *words[: n - 1], F.col("probability").alias("shorter")
            )
            joined = ngrams.join(contexts, words[1:n]).join(lower_probs, words[: n - 1])
            estimates = materialize(
                _interpolate_probabilities(
                    joined, words[:n], F.col("total"), F.col("freed"), F.col("shorter")
                )
            )

        weights = _select_ngram_weights(
            estimates, words, F.col("gain"), F.col("frequency")
        )
        if lower_terms:
            lower_weights = (
                reduce(DataFrame.union, lower_terms)
                .groupBy("key")
                .agg(F.sum("weight"), F.max("frequency"))
            )
            weights = weights.union(lower_weights)
        return Model(
            order, stage_result(weights), math.log(discount_mass / total * uniform_prob)
        )


def compute_perplexities(
    docs: DataFrame, model: Model, directory_slots: int = DIRECTORY_SLOTS
) -> DataFrame:
    """Compute document-level ``n_tokens`` and ``perplexity`` for each distinct (``doc_id``, ``lang``, ``text``)."""
    rows = docs.select("doc_id", "lang", "text")
    sums = sum_weights(
        rows,
        model.weights,
        partial(_keys, model.order),
        "n_tokens long",
        directory_slots,
    )
    perplexity = F.exp(-F.col("weight") / F.col("n_tokens") - model.unknown)
    return sums.select("doc_id", "lang", "n_tokens", perplexity.alias("perplexity"))


def _discount(counts: DataFrame) -> Column:
    """Return each count's discount, estimated from how many n-grams of this order occur one to four times."""
    histogram = Counter(
        dict(
            counts.filter("count <= 4")
            .groupBy(F.col("count").alias("times"))
            .count()
            .collect()
        )
    )
    discounts = _DEFAULT_DISCOUNTS
    if len(histogram) == 4:
        ratio = histogram[1] / (histogram[1] + 2 * histogram[2])
        estimated = [
            k - (k + 1) * ratio * histogram[k + 1] / histogram[k] for k in (1, 2, 3)
        ]
        discounts = estimated if min(estimated) > 0 else discounts
    return F.lit(list(discounts))[(F.least("count", F.lit(3)) - 1).cast("int")]


def _interpolate_probabilities(
    ngrams: DataFrame,
    words: list[str],
    total: Column,
    discount_mass: Column,
    lower_prob: Column,
) -> DataFrame:
    """Compute each n-gram's interpolated ``probability`` and its log ``gain`` over the backoff estimate."""
    discounted_count = F.col("count") - F.col("discount")
    backoff_mass = discount_mass * lower_prob
    probability = (discounted_count + backoff_mass) / total
    gain = F.log1p(discounted_count / backoff_mass)
    return ngrams.select(
        *words, "frequency", probability.alias("probability"), gain.alias("gain")
    )


def _select_ngram_weights(
    df: DataFrame, words: list[str], weight: Column, frequency: Column
) -> DataFrame:
    key = reduce(extended_column, map(F.col, words))
    return df.select(
        key.alias("key"), weight.alias("weight"), frequency.alias("frequency")
    )


def _extract_ngrams(
    words: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"]):
            tokens = tokenize_whitespace(batch["text"][chunk]).appended(END)
            yield pa.record_batch(
                {
                    word: tokens.lagged(lag, START).view(np.int64)
                    for lag, word in enumerate(words)
                }
            )


def _keys(order: int, texts: pa.Array) -> tuple[list[Ragged], dict[str, np.ndarray]]:
    """Return the n-gram keys for every order and the token count of each text.

    N-grams ending at the start token are the contexts of the first word.
    """
    tokens = tokenize_whitespace(texts).appended(END).prepended(START)
    keys = [tokens]
    for lag in range(1, order):
        keys.append(
            Ragged(
                extend_ngram_key(keys[-1].values, tokens.lagged(lag, START)),
                tokens.offsets,
            )
        )
    return keys, {"n_tokens": tokens.lengths - 1}
