"""A hashed maximum-entropy language model with a class-factored softmax (Goodman 2001; Mikolov et al. 2011).

    P(token | history) = P(class | history) * P(output | class, history) * P(token | output)

Tokens are the words from ``text.tokenize_whitespace`` plus one end token per text. The most frequent
tokens have a dedicated output. The rest share outputs by prefix hash and split the probability by their
exact corpus counts with add-one smoothing, so the vocabulary is unbounded and unseen words have nonzero
probability. Each n-gram or skip-gram feature of the history hashes to one weight row per softmax.

Training is one epoch of minibatch gradient descent with iterative parameter mixing (McDonald et al.
2010). Documents are hash-partitioned into shards, so the model is independent of file layout and cluster,
unless an id is duplicated so often that its rows must be spread across shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import Ragged, concat_ranges
from holdfast.llm.batches import pieces
from holdfast.llm.documents import distribution_hash
from holdfast.llm.lookup import sum_weights
from holdfast.llm.staging import Store, stage_result, working_tables
from holdfast.llm.text import END, START, tokenize_whitespace

# Both the number of classes and the number of outputs per class.
WIDTH = 32
_SHARED_OUTPUTS = _OWN_OUTPUTS = WIDTH * WIDTH // 2

_MINIBATCH = 2048
_MAX_SHARDS = 8192
_MIXING_BLOCKS = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters."""

    # Lags of the context words in each feature: a bigram, a trigram and two skip-bigrams.
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    hash_bits: int = 17
    learning_rate: float = 0.25
    # Number of mixing rounds. Each trains on a new subset of the documents, then averages weights across shards.
    mixings: int = 3
    shard_tokens: int = 3_500_000


@dataclass(frozen=True)
class Network:
    """The broadcast part of a model. Its size does not depend on the corpus."""

    features: tuple[tuple[int, ...], ...]
    frequent: np.ndarray  # Sorted keys of the tokens that have a dedicated output.
    output_of: (
        np.ndarray
    )  # Output index of each shared group, then of each frequent token.
    mass: np.ndarray  # Smoothed count of each output, by class.
    weights: np.ndarray

    def examples(self, texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return the tokens of the texts, their output indices, and the hash of each feature at each token."""
        tokens, groups = _tokenize(texts)
        indices = np.minimum(
            np.searchsorted(self.frequent, tokens.values), len(self.frequent) - 1
        )
        outputs = self.output_of[
            np.where(
                self.frequent[indices] == tokens.values,
                _SHARED_OUTPUTS + indices,
                groups,
            )
        ]
        hashes = np.empty((len(self.features), len(outputs)), np.uint64)
        for feature_index, lags in enumerate(self.features):
            hashes[feature_index] = feature_index
            for lag in lags:
                hashes[feature_index] = concat_ranges(
                    hashes[feature_index] ^ tokens.lagged(lag, START)
                )
        return tokens, outputs, hashes.view(np.int64)

    def softmaxes(
        self, outputs: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, tuple]]:
        """Yield active weight rows, probabilities and target indices for the class and within-class softmaxes."""
        classes, within_class = np.divmod(outputs, WIDTH)
        priors = np.vstack([self.mass.sum(axis=1), self.mass])
        priors = np.log(priors / priors.sum(axis=1, keepdims=True)).astype(np.float32)
        for node, targets in (
            (np.zeros_like(classes), classes),
            (classes + 1, within_class),
        ):
            rows = (hashes + node) & (len(self.weights) - 1)
            scores = priors.take(node, axis=0)
            for active_rows in rows:
                scores += self.weights.take(active_rows, axis=0)
            np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
            scores /= (scores @ np.ones(WIDTH, np.float32))[:, None]
            yield rows, scores, (np.arange(len(targets)), targets)

    def analyse(self, texts: pa.Array) -> tuple[list[Ragged], dict[str, np.ndarray]]:
        """Return each text's tokens and its log10 probability excluding the token count terms."""
        tokens, outputs, hashes = self.examples(texts)
        log_probs = -np.log10(self.mass).ravel()[outputs]
        for start in range(0, len(outputs), _MINIBATCH):
            batch = slice(start, start + _MINIBATCH)
            for _, probabilities, target_indices in self.softmaxes(
                outputs[batch], hashes[:, batch]
            ):
                log_probs[batch] += np.log10(probabilities[target_indices])
        return [tokens], {
            "n_tokens": tokens.lengths,
            "context_score": tokens.sums(log_probs),
        }


@dataclass(frozen=True)
class Model:
    """A trained network with its token count table, total token count and vocabulary size."""

    network: Network
    counts: DataFrame
    tokens: int
    vocabulary: int


def train(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> Model:
    """Count tokens and train a model on the ``text`` column.

    A null or empty text contributes only an end token, and duplicate rows are counted each time.
    With empty input, all outputs are equally likely.
    """
    counts = stage_result(
        docs.select("text")
        .mapInArrow(_count_tokens, "key long, group int, frequency long")
        .groupBy("key", "group")
        .agg(F.sum("frequency").alias("frequency"))
    )
    groups = (
        counts.groupBy("group")
        .agg(F.sum("frequency").alias("tokens"), F.count("*").alias("types"))
        .collect()
    )
    top_tokens = (
        counts.orderBy(F.desc("frequency"), "key").limit(_OWN_OUTPUTS).collect()
    )
    num_tokens = sum(group.tokens for group in groups)
    network = _build_unigram_network(groups, top_tokens, config)
    num_shards = min(
        _MAX_SHARDS, 1 + num_tokens // (config.mixings * config.shard_tokens)
    )
    hashed_docs = docs.select("text", distribution_hash(docs).alias("draw"))
    shard = F.pmod("draw", F.lit(num_shards * config.mixings))
    visits = np.zeros(len(network.weights), np.float32)
    for round_index in range(config.mixings):
        round_docs = hashed_docs.filter(
            F.floor(shard / num_shards) == round_index
        ).repartitionById(num_shards, (shard % num_shards).cast("int"))
        train_fn = partial(_train_shard, network, visits, config.learning_rate)
        with working_tables(docs.sparkSession) as store:
            updates = _sum_shard_updates(
                round_docs.sortWithinPartitions("draw").mapInArrow(
                    train_fn, _BLOCK_SCHEMA
                ),
                store,
            )
        if len(updates):
            weighted_deltas = updates[:, :WIDTH]
            new_visits = updates[:, WIDTH]
            network = replace(
                network,
                weights=network.weights
                + weighted_deltas / np.maximum(new_visits, 1)[:, None],
            )
            visits = visits + new_visits / num_shards
    return Model(network, counts, num_tokens, sum(group.types for group in groups))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return one row per distinct ``doc_id`` and ``text``, with the text's log10 probability as ``score``.

    ``base_score`` is the log10 probability under an add-one unigram model of the training tokens, and
    ``n_known`` counts how many of the ``n_tokens`` were seen in training. A null or empty text has one
    token. Null ids are preserved, and other columns are ignored.
    """
    weights = model.counts.withColumn("weight", F.log10(F.col("frequency") + 1))
    metrics_schema = "n_tokens long, context_score double"
    sums = sum_weights(
        docs.select("doc_id", "text"), weights, model.network.analyse, metrics_schema
    )
    return sums.select(
        "doc_id",
        "n_tokens",
        F.col("found").alias("n_known"),
        (
            F.col("weight")
            - F.col("n_tokens") * math.log10(model.tokens + model.vocabulary + 1)
        ).alias("base_score"),
        (F.col("weight") + F.col("context_score")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the token keys and each token's shared group, a hash of its first two bytes."""
    words = tokenize_whitespace(texts)
    prefixes = words.symbols[words.starts].astype(np.uint64) * 256 + words.symbols[
        words.starts + 1
    ] * (words.sizes > 1)
    groups = (concat_ranges(prefixes) % _SHARED_OUTPUTS).astype(np.int32)
    return words.appended(END), Ragged(groups, words.offsets).appended(0).values


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokenized = (_tokenize(batch["text"][chunk]) for chunk in pieces(batch["text"]))
        tables = (
            pa.table({"key": keys.values.view(np.int64), "group": group})
            for keys, group in tokenized
        )
        counts = (
            pa.concat_tables(tables)
            .group_by(["key", "group"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.rename_columns({"count_all": "frequency"}).to_batches()


def _build_unigram_network(
    groups: list, top_tokens: list, config: TrainingConfig
) -> Network:
    """Build a zero-initialized network whose classes group outputs of similar frequency."""
    keys = np.array([token.key for token in top_tokens] or [END], np.int64).view(
        np.uint64
    )
    # Every output reserves a count of one for out-of-vocabulary words.
    mass = np.ones(WIDTH * WIDTH)
    for group in groups:
        mass[group.group] += group.tokens + group.types
    for token, index in zip(top_tokens, np.argsort(np.argsort(keys))):
        mass[token.group] -= token.frequency + 1
        mass[_SHARED_OUTPUTS + index] = token.frequency + 1
    order = np.argsort(-mass, kind="stable")
    weights = np.zeros((1 << config.hash_bits, WIDTH), np.float32)
    return Network(
        config.features,
        np.sort(keys),
        np.argsort(order),
        mass[order].reshape(WIDTH, WIDTH),
        weights,
    )


_BLOCK_SCHEMA = "block long, numbers binary"


def _train_shard(
    start: Network,
    earlier_visits: np.ndarray,
    rate: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one shard, yielding each weight row's visit-weighted delta and its visit count."""
    network = replace(start, weights=start.weights.copy())
    visits = earlier_visits.astype(np.float64)
    for batch in batches:
        for chunk in pieces(batch["text"]):
            _, outputs, hashes = network.examples(batch["text"][chunk])
            # Strided slicing mixes many documents into each minibatch.
            stride = math.ceil(len(outputs) / _MINIBATCH)
            for offset in range(stride):
                _apply_gradient_step(
                    network,
                    visits,
                    rate,
                    outputs[offset::stride],
                    hashes[:, offset::stride],
                )
    new_visits = (visits - earlier_visits).astype(np.float32)[:, None]
    updates = np.hstack([(network.weights - start.weights) * new_visits, new_visits])
    for block, values in enumerate(np.array_split(updates, _MIXING_BLOCKS)):
        yield pa.record_batch({"block": [block], "numbers": [values.tobytes()]})


def _apply_gradient_step(
    network: Network,
    visits: np.ndarray,
    rate: float,
    outputs: np.ndarray,
    hashes: np.ndarray,
) -> None:
    """Apply a sparse gradient update. A row's learning rate decays with its visits; no weight changes by more than 1."""
    # Scatter cost is per element, so pack two adjacent weights into one complex number.
    weight_pairs = network.weights.view(np.complex64)
    columns = np.tile(np.arange(weight_pairs.shape[1]), len(outputs))
    for rows, gradient, target_indices in network.softmaxes(outputs, hashes):
        gradient[target_indices] -= 1
        visits_before = visits.take(rows)
        np.add.at(visits, rows.ravel(), 1.0)
        visits_after = visits.take(rows)
        rates = np.minimum(
            rate / np.sqrt(visits_after), 1 / (visits_after - visits_before)
        ).astype(np.float32)
        for active_rows, row_rates in zip(rows, rates):
            flat_indices = (
                np.repeat(active_rows * weight_pairs.shape[1], weight_pairs.shape[1])
                + columns
            )
            np.subtract.at(
                weight_pairs.ravel(),
                flat_indices,
                np.einsum("ij,i->ij", gradient, row_rates).view(np.complex64).ravel(),
            )


def _sum_shard_updates(updates: DataFrame, store: Store) -> np.ndarray:
    """Sum the updates from all shards. Each block is reduced in one task, and only the totals are collected."""
    totals = (
        store(updates.repartition("block").mapInArrow(_sum_blocks, _BLOCK_SCHEMA))
        .toArrow()
        .sort_by("block")
    )
    return np.frombuffer(b"".join(totals["numbers"].to_pylist()), np.float32).reshape(
        -1, WIDTH + 1
    )


def _sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for block, values in zip(batch["block"].to_pylist(), batch["numbers"]):
            totals[block] = totals.get(block, 0) + np.frombuffer(
                values.as_py(), np.float32
            ).astype(np.float64)
    for block, total in totals.items():
        yield pa.record_batch(
            {"block": [block], "numbers": [total.astype(np.float32).tobytes()]}
        )
