"""Pack tokenized documents into training sequences using first-fit decreasing (Johnson 1973).

Documents are hash-partitioned into random groups, and each group is tokenized and packed independently.
This takes one shuffle of the texts and mixes sources within sequences. The sequences are deterministic
across clusters unless an id is heavily duplicated.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.batches import pieces
from holdfast.llm.documents import distribution_hash
from holdfast.llm.tokenizing import ID_TYPE, Encoder
from holdfast.runtime import get_shuffle_partitions

_PIECE_SCHEMA = pa.schema(
    (name, pa.binary() if name == "ids" else pa.int64())
    for name in (
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        "sequence_id",
        "offset",
    )
)

_TOKENIZE_CHUNK_BYTES = 1 << 20
_PIECES_PER_BATCH = 512

# To bound memory, a group of unusually long documents is packed in batches of about this many tokens.
_LOT_TOKENS = 1 << 23

_Document = tuple[int, int | None, np.ndarray]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    group_size: int = 8192,
    seed: int = 42,
) -> DataFrame:
    """Return one row per document segment, placed at ``offset`` in the sequence ``sequence_id``.

    A document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total, so a null or
    empty text is one token. Only documents longer than ``capacity`` are split, into full sequences and a
    remainder. A segment holds ``length`` token ids beginning at ``start``, stored in ``ids`` as
    little-endian unsigned 32-bit integers.

    Every row is packed, including duplicates and rows with a null id. Segments of equal length are placed
    in an order determined by ``seed``. Invalid UTF-8 is replaced with U+FFFD, and other columns are ignored.
    """
    if capacity < 1 or group_size < 1:
        raise ValueError("capacity and group_size must be positive")
    num_groups = max(1, math.ceil(docs.count() / group_size))
    num_partitions = min(num_groups, get_shuffle_partitions(docs.sparkSession))
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return (
        texts.withColumn("draw", distribution_hash(texts, F.lit(seed)))
        .withColumn("group", F.pmod("draw", F.lit(num_groups)))
        .repartitionById(num_partitions, (F.col("group") % num_partitions).cast("int"))
        .sortWithinPartitions("group", "draw")
        .mapInArrow(
            partial(_pack_groups, vocabulary, end_id, capacity),
            from_arrow_schema(_PIECE_SCHEMA),
        )
    )


def build_padded_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``capacity``, the unpadded ``length`` and segment offsets."""
    sorted_segments = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_segments.alias("pieces"))
        .withColumn(
            "ids",
            F.call_function(
                "rpad", concatenated_ids, F.lit(capacity * ID_TYPE.itemsize), padding
            ),
        )
        .select("sequence_id", "length", F.col("pieces.offset").alias("offsets"), "ids")
    )


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return each item's bin index and its offset within that bin.

    The leaves of a tournament tree hold each bin's free space, and each internal node holds the maximum
    of its subtree. The first bin that fits is therefore found and updated in logarithmic time.
    """
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < lengths[item])
        bins[item], offsets[item] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= lengths[item]
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _get_encoder(vocabulary: Broadcast) -> Encoder:
    """Return the worker's encoder, cached in its copy of the broadcast value for reuse across tasks."""
    cache = vocabulary.value
    if "encoder" not in cache:
        cache["encoder"] = Encoder(cache["definition"])
    return cache["encoder"]


def _pack_groups(
    vocabulary: Broadcast, end_id: int, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group, group_docs in groupby(
        _tokenize_batches(batches, _get_encoder(vocabulary), end_id), itemgetter(0)
    ):
        base_sequence_id = group << 32
        for doc_batch in _batch_documents(group_docs):
            segments = [
                segment
                for _, doc_id, ids in doc_batch
                for segment in _split_document(doc_id, ids, capacity)
            ]
            bins, offsets = first_fit_decreasing(
                [length for _, _, length, *_ in segments], capacity
            )
            packed = (
                (*segment, base_sequence_id + bin_index, offset)
                for segment, bin_index, offset in zip(segments, bins, offsets)
            )
            for rows in batched(packed, _PIECES_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_PIECE_SCHEMA))
                )
            base_sequence_id += max(bins) + 1


def _split_document(
    doc_id: int | None, ids: np.ndarray, capacity: int
) -> Iterator[tuple]:
    for start in range(0, len(ids), capacity):
        segment = ids[start : start + capacity]
        # Copy to bytes because PyArrow never releases a memoryview passed to it.
        yield doc_id, start, len(segment), len(ids), segment.tobytes()


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_Document]:
    for batch in batches:
        for chunk in pieces(batch["text"], _TOKENIZE_CHUNK_BYTES):
            docs = batch[chunk]
            ids = encoder.encode(docs["text"]).appended(end_id)
            yield from zip(docs["group"].to_pylist(), docs["doc_id"].to_pylist(), ids)


def _batch_documents(docs: Iterable[_Document]) -> Iterator[list[_Document]]:
    batch, num_tokens = [], 0
    for doc in docs:
        if num_tokens >= _LOT_TOKENS:
            yield batch
            batch, num_tokens = [], 0
        batch.append(doc)
        num_tokens += len(doc[-1])
    yield batch
