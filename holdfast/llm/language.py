"""Language identification with string kernels (Ionescu, Popescu and Cahill 2014).

The blended-spectrum presence kernel counts the distinct character n-grams of several lengths shared by two
texts, normalized by the geometric mean of their n-gram counts. A one-vs-rest kernel ridge regression is
fitted per language on the kernel values at a few landmark texts (Nystroem approximation).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import Ragged, from_blob, spans, splitmix64
from holdfast.llm.batches import apply_text_udf, pieces
from holdfast.llm.documents import bounded_sample
from holdfast.llm.staging import working_tables
from holdfast.llm.text import SPACE, normalize_code_points
from holdfast.runtime import collect_small

UNDETERMINED = "und"

_FITTING_TASKS = 16

# The model is broadcast and has one weight per language and n-gram hash. This caps its size at 1 GiB.
_MAX_WEIGHTS = 1 << 28

# Inverse softmax temperature for converting regression outputs, which lie near -1 and 1, to scores.
_SCORE_SCALE = 8.0


@dataclass(frozen=True)
class SpectrumKernel:
    """The kernel's n-gram length range and hash width in bits."""

    shortest: int = 2
    longest: int = 5
    hash_bits: int = 18

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.longest or not 8 <= self.hash_bits <= 21:
            raise ValueError(
                "n-gram lengths must be positive and in order, and hash_bits from 8 to 21"
            )

    def presence(self, texts: pa.Array) -> Ragged:
        """Build the sparse binary text-by-n-gram matrix. Runs of non-letters collapse to a single space."""
        code_points = normalize_code_points(texts, "LM")
        is_space = code_points.values == SPACE
        keep_mask = ~(is_space & np.roll(is_space, 1))
        keep_mask[code_points.offsets[:-1]] = True
        code_points = Ragged.of_lengths(
            code_points.values[keep_mask], code_points.sums(keep_mask, np.int64)
        )
        # Each entry packs the row index above the hash, so one sort groups rows and makes duplicates adjacent.
        row_starts = np.arange(len(code_points) + 1, dtype=np.uint32) << self.hash_bits
        rows = np.repeat(row_starts[:-1], code_points.lengths)
        hashes, entries = np.zeros_like(rows), []
        for lag in range(self.longest):
            hashes = (
                hashes ^ hashes >> 15 ^ np.roll(code_points.values, lag)
            ) * np.uint32(0x9E3779B1)
            if lag + 1 >= self.shortest:
                entries.append(rows | hashes >> (32 - self.hash_bits))
                entries[-1][
                    spans(
                        code_points.offsets[:-1], np.minimum(code_points.lengths, lag)
                    )
                ] = row_starts[-1]
        entries = np.concatenate([*entries, row_starts[-1:]])
        entries.sort()
        entries = entries.take(np.flatnonzero(entries[:-1] != entries[1:]))
        return Ragged(
            entries & np.uint32((1 << self.hash_bits) - 1),
            np.searchsorted(entries, row_starts),
        )


def normalized_product(presence: Ragged, matrix: np.ndarray) -> np.ndarray:
    """Multiply the L2-normalized presence rows by ``matrix``, which has one row per n-gram."""
    sums = presence.sums(matrix.take(presence.values, axis=0))
    return sums / np.sqrt(np.maximum(presence.lengths, 1))[:, None]


class Landmarks:
    """Bit-packed presence matrix of the landmark texts, with one row per n-gram and one bit per landmark."""

    def __init__(self, ngrams: Ragged, spectrum: SpectrumKernel) -> None:
        self.scales = 1 / np.sqrt(np.maximum(ngrams.lengths, 1))
        self.bits = np.zeros((1 << spectrum.hash_bits, -(-len(ngrams) // 8)), np.uint8)
        for landmark in range(len(ngrams)):
            self.bits[ngrams[landmark], landmark // 8] |= 128 >> landmark % 8

    def kernel(self, presence: Ragged) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        shared_counts = np.empty((len(presence), len(self.scales)))
        for row in range(len(presence)):
            bits = np.unpackbits(
                self.bits.take(presence[row], axis=0), axis=1, count=len(self.scales)
            )
            shared_counts[row] = bits.sum(axis=0, dtype=np.uint32)
        return (
            shared_counts
            * self.scales
            / np.sqrt(np.maximum(presence.lengths, 1))[:, None]
        )


@dataclass(frozen=True)
class Model:
    """A fitted language classifier.

    The outputs are ``(texts @ landmarks.T) @ coefficients``. ``weights`` holds ``landmarks.T @ coefficients``,
    so scoring a batch takes one matrix multiplication regardless of the number of landmarks.
    """

    spectrum: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return the regression output for each text and language."""
        return normalized_product(self.spectrum.presence(texts), self.weights)

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and confidence score for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            outputs = self.outputs(texts)[has_letter]
            labels[has_letter] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[has_letter] = 1 / np.exp(
                _SCORE_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def train(
    docs: DataFrame,
    texts_per_language: int = 2000,
    landmarks: int = 256,
    ridge: float = 0.1,
    spectrum: SpectrumKernel = SpectrumKernel(),
) -> Model:
    """Fit a classifier on up to ``texts_per_language`` distinct, untruncated texts per ``lang``.

    Landmarks are taken evenly from the start of each language's sample. Rows with a null ``lang`` or
    no letters are ignored. A model with no training data classifies every text as undetermined.
    """
    labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    sample = bounded_sample(labelled, texts_per_language, ["lang"]).filter(
        F.col("text").rlike(r"\p{L}")
    )
    with working_tables(docs.sparkSession) as materialize:
        return _fit(materialize(sample), landmarks, ridge, spectrum)


def identify_language(model: Model, text: Column | str = "text") -> Column:
    """Return a struct column with the full text's predicted ``lang`` and a confidence ``score`` from 0 to 1.

    Texts that are null or have no letters get ``und`` with score 0. Ties are broken alphabetically by
    language. The prediction depends only on the text, so duplicate rows get identical results.
    """
    return apply_text_udf(model.classify, "struct<lang string, score double>", text)


def filter_by_language_score(
    docs: DataFrame, model: Model, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose language is identified with a score of at least ``min_score``.

    A model with no languages cannot score texts, so it drops only those without letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        F.nullif(identify_language(model)["score"], F.lit(0.0)) >= min_score
    )


def _fit(
    sample: DataFrame, landmarks: int, ridge: float, spectrum: SpectrumKernel
) -> Model:
    """Fit the ridge regressions on a materialized sample, which is scanned three times."""
    languages = tuple(
        sorted(row.lang for row in collect_small(sample.select("lang").distinct()))
    )
    if len(languages) << spectrum.hash_bits > _MAX_WEIGHTS:
        raise ValueError(
            f"{len(languages)} languages need fewer hash_bits than {spectrum.hash_bits}"
        )
    weights = np.zeros((1 << spectrum.hash_bits, len(languages)), np.float32)
    if not languages:
        return Model(spectrum, languages, weights)
    landmark_docs = sample.orderBy("position", "lang").limit(
        max(landmarks, len(languages))
    )
    ngram_lists = (
        landmark_docs.select(
            apply_text_udf(partial(_extract_ngram_lists, spectrum), "array<int>")
        )
        .toArrow()[0]
        .combine_chunks()
    )
    ngrams = Ragged(ngram_lists.values.to_numpy(), ngram_lists.offsets.to_numpy())
    basis = Landmarks(ngrams, spectrum)
    compute_moments = partial(_compute_partial_moments, spectrum, basis, languages)
    partitioned = sample.repartitionById(
        _FITTING_TASKS, (F.col("position") % _FITTING_TASKS).cast("int")
    )
    moments = [
        from_blob(row.moments)
        for row in partitioned.mapInArrow(compute_moments, "moments binary").collect()
    ]
    gram, targets = map(sum, zip(*moments))
    coefficients = np.linalg.lstsq(gram + ridge * basis.kernel(ngrams), targets)[0]
    for landmark, row in enumerate(coefficients * basis.scales[:, None]):
        weights[ngrams[landmark]] += row
    return Model(spectrum, languages, weights)


def _extract_ngram_lists(spectrum: SpectrumKernel, texts: pa.Array) -> pa.ListArray:
    presence = spectrum.presence(texts)
    return pa.ListArray.from_arrays(
        presence.offsets.astype(np.int32), presence.values.astype(np.int32)
    )


def _compute_partial_moments(
    spectrum: SpectrumKernel,
    basis: Landmarks,
    languages: tuple[str, ...],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial sums for both sides of the normal equations."""
    gram = np.zeros((len(basis.scales),) * 2)
    targets = np.zeros((len(basis.scales), len(languages)))
    for batch in batches:
        for chunk in pieces(batch["text"]):
            kernel = basis.kernel(spectrum.presence(batch["text"][chunk]))
            labels = batch["lang"][chunk].to_numpy(zero_copy_only=False)
            gram += kernel.T @ kernel
            targets += kernel.T @ np.where(
                labels[:, None] == np.array(languages, object), 1.0, -1.0
            )
    yield pa.record_batch({"moments": [splitmix64(gram, targets)]})
