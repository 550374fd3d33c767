"""Sum the weights of each document's keys using a lookup table of any size.

The table stays partitioned and is joined by key, after a pre-filter against a fixed-size broadcast
directory. Each directory slot caches the most frequent key that hashes to it, so hot keys are resolved
map-side, and holds a Bloom filter of the others, so most missing keys are never shuffled either.
The directory is only an optimization: its size does not affect the sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from holdfast.llm.arrays import Ragged
from holdfast.llm.batches import pieces
from holdfast.llm.staging import working_tables

# 24 MiB.
DIRECTORY_SLOTS = 1 << 20

# The six key bits starting at each offset select one Bloom filter bit to set.
_FILTER_BIT_OFFSETS = (40, 46, 52, 58)

TextAnalyzer = Callable[[pa.Array], tuple[Sequence[Ragged], dict[str, np.ndarray]]]


class _Directory:
    def __init__(self, slots: np.ndarray) -> None:
        self.slots = slots

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a cache hit mask, the weights (0 for misses), and a mask of misses that may be in the table."""
        cached_key, weight, bloom = self.slots.take(
            keys.view(np.int64) & (len(self.slots) - 1), axis=0
        ).T
        bits = np.zeros_like(keys)
        for offset in _FILTER_BIT_OFFSETS:
            bits |= np.uint64(1) << (keys >> np.uint64(offset) & np.uint64(63))
        is_cached = cached_key == keys
        return (
            is_cached,
            weight.view(np.float64) * is_cached,
            (bloom & bits == bits) & ~is_cached,
        )


def _build_directory(weights: DataFrame, max_slots: int) -> _Directory:
    num_slots = 1 << min(weights.count().bit_length(), max_slots.bit_length() - 1)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(key, {offset}) & 63))"
        for offset in _FILTER_BIT_OFFSETS
    )
    agg_exprs = (
        F.max_by("key", "frequency"),
        F.max_by("weight", "frequency"),
        F.bit_or(F.expr(bits)),
    )
    by_slot = (
        weights.groupBy(F.col("key").bitwiseAND(num_slots - 1))
        .agg(*agg_exprs)
        .toDF("slot", "key", "weight", "bloom")
    )
    with working_tables(weights.sparkSession) as store:
        occupied_slots = store(by_slot).toArrow()
    slots = np.zeros((num_slots, 3), np.uint64)
    for field_index, column in enumerate(occupied_slots.columns[1:]):
        slots[occupied_slots[0].to_numpy(), field_index] = column.to_numpy().view(
            np.uint64
        )
    return _Directory(slots)


def sum_weights(
    docs: DataFrame,
    weights: DataFrame,
    analyzer: TextAnalyzer,
    metrics_schema: str,
    directory_slots: int = DIRECTORY_SLOTS,
) -> DataFrame:
    """Return each distinct row of ``docs`` without ``text``, adding the metrics, ``found`` and ``weight``.

    ``weights`` is a materialized table with a unique ``key``, its ``weight`` and its ``frequency``.
    ``analyzer`` takes a batch of texts and returns one or more key lists per text, plus the per-text
    metrics declared in ``metrics_schema``. ``found`` counts the keys matched in the table, including
    duplicates, and ``weight`` is the sum of their weights.
    """
    directory = _build_directory(weights, directory_slots)
    passthrough_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    doc_fields = (
        docs.select(passthrough_cols).schema.fields
        + StructType.fromDDL(f"{metrics_schema}, found long, weight double").fields
    )
    # Distinguishes rows with the same id. It is shuffled with every key, so use a 64-bit hash only for null ids.
    variant = F.when(
        F.col("doc_id").isNull(), F.xxhash64(*passthrough_cols, "text")
    ).otherwise(F.hash(*passthrough_cols, "text"))
    keyed_docs = docs.withColumn("variant", variant)
    schema = StructType(keyed_docs.select("doc_id", "variant").schema.fields[:]).add(
        "key", LongType()
    )

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["text"]):
                yield _lookup_batch(batch[chunk], passthrough_cols, analyzer, directory)

    # Each document has one row with its metrics in `own`, plus one row with a null `own` per unresolved key.
    joined = (
        keyed_docs.mapInArrow(
            lookup_partition, schema.add("own", StructType(doc_fields))
        )
        .join(weights.select("key", "weight"), "key", "left")
        .withColumn("weight", F.when(F.col("own").isNull(), F.col("weight")))
        .groupBy("doc_id", "variant", "own")
        .agg(
            F.count("own").alias("copies"),
            F.count("weight").alias("found"),
            F.sum("weight").alias("weight"),
        )
        .groupBy("doc_id", "variant")
        .agg(
            F.max("own").alias("own"),
            *(F.sum(name).alias(name) for name in ("copies", "found", "weight")),
        )
    )
    return joined.select(
        "doc_id",
        *(F.col("own")[field.name].alias(field.name) for field in doc_fields[:-2]),
        F.expr("own.found + found div copies").alias("found"),
        F.expr("own.weight + coalesce(weight, 0) / copies").alias("weight"),
    )


def _lookup_batch(
    docs: pa.RecordBatch,
    passthrough_cols: list[str],
    analyzer: TextAnalyzer,
    directory: _Directory,
) -> pa.RecordBatch:
    """Return one row per document with its cache hit totals, followed by one row per unresolved key."""
    key_lists, metrics = analyzer(docs["text"])
    hit_counts = np.zeros(len(docs), np.int64)
    weight_sums = np.zeros(len(docs))
    # Document rows need a join key only to distribute them evenly across the join's partitions.
    synthetic_keys = (
        docs["doc_id"].fill_null(0).to_numpy().astype(np.int64)
        ^ docs["variant"].to_numpy()
    )
    doc_indices = [np.arange(len(docs))]
    join_keys = [synthetic_keys]
    for keys in key_lists:
        is_cached, weights, needs_join = directory.look_up(keys.values)
        hit_counts += keys.sums(is_cached, np.int64)
        weight_sums += keys.sums(weights)
        doc_indices.append(keys.rows[needs_join])
        join_keys.append(keys.values[needs_join].view(np.int64))
    doc_data = (
        {name: docs[name] for name in passthrough_cols}
        | metrics
        | {"found": hit_counts, "weight": weight_sums}
    )
    doc_data = pa.record_batch(doc_data).to_struct_array()
    rows = docs.select(["doc_id", "variant"]).take(np.concatenate(doc_indices))
    rows = rows.append_column("key", pa.array(np.concatenate(join_keys)))
    return rows.append_column(
        "own",
        pa.concat_arrays(
            [doc_data, pa.nulls(len(rows) - len(doc_data), doc_data.type)]
        ),
    )
