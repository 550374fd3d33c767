"""Detect toxic passages as maximal-scoring segments of word log-odds.

1. Each word is scored by its log-odds of occurring in a toxic rather than a clean document, under a Dirichlet
   prior (Monroe, Colaresi and Quinn 2008). Uninformative words share a slightly negative default score.
2. A linear scan finds every maximal segment, so an insult stands out however long the surrounding text is.
3. Among n clean words, about K n exp(-lambda S) segments reach the score S by chance (Karlin and Altschul
   1990). K and lambda are fitted on clean documents, which gives each passage a p-value.
4. The positive surprisals, lambda S - ln(K n), are summed into the document's evidence (Karlin and Altschul 1993),
   which a fitted sigmoid converts to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from holdfast.llm.arrays import concat_ranges
from holdfast.llm.batches import apply_text_udf, pieces
from holdfast.llm.documents import labelled_sample
from holdfast.llm.segments import Segment, maximal_segments
from holdfast.llm.staging import working_tables
from holdfast.llm.text import END, START, Words, extend_ngram_key, tokenize_alphanumeric

# Words are bucketed by this many hash bits, which bounds the model size regardless of vocabulary size.
_BUCKET_BITS = 24

# Upper bound on the score of neutral words. It is negative so that passages do not extend indefinitely.
_DRIFT_LIMIT = -1e-3

_SIGNIFICANCE = 0.05

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_ASSESSMENT_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


@dataclass(frozen=True)
class Prior:
    """Prior hyperparameters for estimating word log-odds."""

    # The Dirichlet pseudo-count of each word, divided between the classes in proportion to their sizes.
    strength: float = 1.0
    # The fraction of words that are toxicity markers. Log-odds are shrunk by the posterior probability of being one.
    marker_share: float = 1e-3


@dataclass(frozen=True)
class Lexicon:
    """Clean and toxic document frequencies of each informative word, with per-class totals over all words."""

    buckets: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    prior: Prior

    def log_odds(self, counts: np.ndarray) -> np.ndarray:
        """Compute word scores from per-class counts. Words not overrepresented in toxic documents score 0."""
        class_shares = self.totals / self.totals.sum()
        rates = (counts + self.prior.strength * class_shares) / class_shares
        return np.maximum(np.log(rates[:, 1] / rates[:, 0]), 0) * self._marker_chance(
            counts
        )

    def _marker_chance(self, counts: np.ndarray) -> np.ndarray:
        """Estimate the marker probability from the likelihood ratio against equal class rates, with a BIC penalty."""
        doc_freq = np.maximum(counts.sum(axis=1), 1)
        expected = doc_freq[:, None] * self.totals / self.totals.sum()
        log_bayes_factor = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
            axis=1
        ) - np.log(doc_freq) / 2
        return 1 / (1 + np.exp(-log_bayes_factor) * (1 / self.prior.marker_share - 1))

    @cached_property
    def _entries(self) -> np.ndarray:
        """Each bucket's 1-based lexicon index, or 0 if absent. Unwritten zero pages use no physical memory."""
        entries = np.zeros(1 << _BUCKET_BITS, np.int32)
        entries[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return entries

    @cached_property
    def _scores(self) -> dict[int | None, np.ndarray]:
        """Score tables for the full counts (key None) and leave-one-out counts per label. Index 0 is the default score."""
        neutral_shares = (
            1 - self._marker_chance(self.counts) @ self.counts / self.totals
        )
        drift = min(math.log(neutral_shares[1] / neutral_shares[0]), _DRIFT_LIMIT)
        held_out_counts = {None: (0, 0), 0: (1, 0), 1: (0, 1)}
        return {
            label: drift
            + np.append(0, self.log_odds(np.maximum(self.counts - held_out, 0)))
            for label, held_out in held_out_counts.items()
        }

    def segments(
        self, words: Words, training_labels: Iterable[int | None]
    ) -> list[list[Segment]]:
        """Return the maximal segments of each text, using leave-one-out scores for texts with a training label."""
        entries = self._entries.take(_hash_buckets(words))
        bounds = zip(words.offsets, words.offsets[1:], training_labels)
        return [
            maximal_segments(self._scores[label].take(entries[start:end]))
            for start, end, label in bounds
        ]


@dataclass(frozen=True)
class Model:
    """Toxicity model: the lexicon, the extreme-value parameters K and lambda, and a sigmoid over ln(1 + evidence)."""

    lexicon: Lexicon
    chance_rate: float
    decay: float
    intercept: float
    slope: float

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability and statistically significant passages of each text."""
        words = tokenize_alphanumeric(texts)
        assessments = []
        for row, segments in enumerate(
            self.lexicon.segments(words, [None] * len(words))
        ):
            evidence = 0.0
            passages = []
            offset = words.offsets[row]
            # Clamp the expected number of random segments to at least 1, even for very short texts.
            log_expected = math.log(max(self.chance_rate * words.lengths[row], 1))
            for segment in segments:
                surprisal = max(self.decay * segment.score - log_expected, 0)
                evidence += surprisal
                if (p_value := -math.expm1(-math.exp(-surprisal))) <= _SIGNIFICANCE:
                    char_range = words.character_range(
                        offset + segment.first, offset + segment.end
                    )
                    passages.append((*char_range, segment.score, p_value))
            logit = self.intercept + self.slope * math.log1p(evidence)
            assessments.append(((1 + math.tanh(logit / 2)) / 2, passages))
        return pa.array(assessments, _ASSESSMENT_TYPE)


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 50_000,
    prior: Prior = Prior(),
) -> Model:
    """Fit the model on the full text of at most ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values and nulls are ignored. Words are counted once
    per document and near duplicates once per label, so repetition cannot make a neutral word look toxic. Both
    calibration steps use leave-one-out counts. Without any labels, every text scores below 0.5.
    """
    valid_labels = labels.where(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    )
    with working_tables(docs.sparkSession) as store:
        sample = store(
            _deduplicate_by_minhash(labelled_sample(docs, valid_labels, sample_size))
        )
        lexicon = _build_lexicon(store(_word_counts(sample)), prior)
        scan = partial(_scan_sample, lexicon)
        scored = store(
            sample.mapInArrow(scan, "label int, words long, scores array<double>")
        )
        clean_stats = scored.where("label = 0").selectExpr(
            "sum(words)", "sum(size(scores))", f"sum({_sum_over_scores_sql('score')})"
        )
        num_words, num_segments, total_score = (
            value or 0 for value in clean_stats.first()
        )
        # Maximum-likelihood fit with a pseudo-count of one segment. Lambda is capped at 1, its value for true log-odds.
        chance_rate = (num_segments + 1) / (num_words + 1)
        decay = min(1.0, (num_segments + 1) / (total_score + 1))
        evidence_sql = _sum_over_scores_sql(
            f"greatest({decay}D * score - greatest(ln({chance_rate}D * words), 0), 0)"
        )
        # Rounding limits the collected result to a few thousand rows, regardless of the document count.
        outcomes = (
            scored.groupBy(F.expr(f"round(log1p({evidence_sql}), 2)"), "label")
            .count()
            .collect()
        )
    return Model(
        lexicon,
        chance_rate,
        decay,
        *_fit_sigmoid(np.array(sorted(outcomes), float).reshape(-1, 3)),
    )


def assess(model: Model, text: Column | str = "text") -> Column:
    """Return a struct column with the whole text's toxicity probability (``score``) and its significant ``passages``.

    Each passage has 0-based ``start`` and ``end`` (exclusive) character offsets, its ``log_odds``, and the
    ``p_value`` (at most 0.05) of a score that high in a clean text of the same length. Ties go to the shortest
    segment. Null and empty texts get the lowest score and no passages. Only the text column is read.
    """
    return apply_text_udf(
        model.assess, from_arrow_type(_ASSESSMENT_TYPE).simpleString(), text
    )


def _sum_over_scores_sql(term: str) -> str:
    return f"aggregate(scores, 0D, (total, score) -> total + {term})"


def _hash_buckets(words: Words) -> np.ndarray:
    return (words.values >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Keep one text per label and minimum trigram hash, which near duplicates usually share."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        tokens = tokenize_alphanumeric(texts).appended(END)
        trigrams = concat_ranges(
            extend_ngram_key(
                extend_ngram_key(tokens.values, tokens.lagged(1, START)),
                tokens.lagged(2, START),
            )
        )
        return pa.array(
            np.minimum.reduceat(trigrams.view(np.int64), tokens.offsets[:-1])
        )

    with_minhash = sample.withColumn("family", apply_text_udf(compute_minhash, "long"))
    return with_minhash.groupBy("label", "family").agg(F.min("text").alias("text"))


def _word_counts(sample: DataFrame) -> DataFrame:
    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["text"], 1 << 20):
                words = tokenize_alphanumeric(batch["text"][chunk])
                row_bucket_keys = np.sort(
                    words.rows << _BUCKET_BITS | _hash_buckets(words)
                )
                rows, buckets = np.divmod(
                    row_bucket_keys[np.diff(row_bucket_keys, prepend=-1) > 0],
                    1 << _BUCKET_BITS,
                )
                buckets, inverse, doc_freq = np.unique(
                    buckets, return_inverse=True, return_counts=True
                )
                toxic_freq = np.bincount(
                    inverse, batch["label"][chunk].to_numpy()[rows]
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "bucket": buckets,
                        "clean": doc_freq - toxic_freq,
                        "toxic": toxic_freq,
                    }
                )

    partial_counts = sample.mapInArrow(
        count_doc_frequencies, "bucket long, clean long, toxic long"
    )
    return partial_counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _build_lexicon(counts: DataFrame, prior: Prior) -> Lexicon:
    totals = np.array(
        [
            (total or 0) + 1.0
            for total in counts.agg(F.sum("clean"), F.sum("toxic")).first()
        ]
    )
    candidates = counts.where(
        (F.col("toxic") > 1) & (F.col("toxic") / totals[1] > F.col("clean") / totals[0])
    )
    buckets, *counts_by_label = (
        column.to_numpy() for column in candidates.toArrow().sort_by("bucket").columns
    )
    unpruned = Lexicon(buckets, np.column_stack(counts_by_label), totals, prior)
    is_informative = (
        unpruned.log_odds(np.maximum(unpruned.counts - (1, 0), 0)) > -_DRIFT_LIMIT
    )
    return Lexicon(
        buckets[is_informative], unpruned.counts[is_informative], totals, prior
    )


def _scan_sample(
    lexicon: Lexicon, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"]):
            words, labels = (
                tokenize_alphanumeric(batch["text"][chunk]),
                batch["label"][chunk],
            )
            scores = [
                [segment.score for segment in segments]
                for segments in lexicon.segments(words, labels.to_pylist())
            ]
            scores = pa.array(scores, pa.list_(pa.float64()))
            yield pa.record_batch(
                {"label": labels, "words": words.lengths, "scores": scores}
            )


def _fit_sigmoid(outcomes: np.ndarray) -> tuple[float, float]:
    """Fit a lightly regularized logistic regression on (value, label, count) rows and return its intercept and slope."""
    values, labels, counts = outcomes.T
    design = np.column_stack([np.ones_like(values), values])
    initial_weights = np.array([-2.0, 1.0])
    penalty = 0.1 * np.eye(2)
    # Bohning's bound on the Hessian guarantees that every step improves the fit, even if the classes are separable.
    inv_hessian_bound = np.linalg.inv(design.T * counts @ design / 4 + penalty)
    weights = initial_weights
    for _ in range(5000):
        residuals = counts * (labels - (1 + np.tanh(design @ weights / 2)) / 2)
        weights = weights + inv_hessian_bound @ (
            design.T @ residuals - penalty @ (weights - initial_weights)
        )
    return float(weights[0]), float(max(weights[1], 1e-3))
