"""Near-duplicate detection using SimHash (Charikar 2002) and sharded BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The bits are split into blocks,
and two fingerprints within the Hamming radius differ in at most that many blocks. Fingerprints that match
on a combination of blocks share a tree, so every link is found within a tree. The trees are built in shards
of bounded size, and each task emits only a spanning forest of the links it finds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import Ragged, from_blob, splitmix64
from holdfast.llm.batches import apply_text_udf
from holdfast.llm.bk_forest import BKForest
from holdfast.llm.components import connected_components, union_sets
from holdfast.llm.documents import DOCUMENT_KEY, nest_with_key, identity
from holdfast.llm.staging import Store, stage_result, working_tables
from holdfast.llm.text import to_utf8_bytes

_HASH_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate criteria and search tuning options. The tuning options never affect results."""

    shingle_words: int = 4
    radius: int = 4
    tree_nodes: int = 2048
    shard_nodes: int = 16_384
    broadcast_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < 32:
            raise ValueError(
                "a shingle needs a word, and the radius must be from 0 to 31 bits"
            )


def fingerprint(
    text: Column | str, shingle_words: int = SimHashConfig.shingle_words
) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated as
    one shingle. Null texts and texts without words have fingerprint 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "long", text)


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts without words are matched like any other. Duplicate rows are preserved. Rows with a null id are
    included, and ``component_id`` is null only if all ids in the group are null. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, config).select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ``doc_id``, with all its columns."""
    is_canonical = "doc_order = first.doc_order AND digest = first.digest"
    canonical_keys = (
        _assign_duplicate_groups(docs, config)
        .filter(is_canonical)
        .select(*DOCUMENT_KEY)
    )
    # Duplicate rows are combined map-side before the shuffle, which the join then reuses.
    return (
        nest_with_key(docs)
        .dropDuplicates(DOCUMENT_KEY)
        .join(canonical_keys, DOCUMENT_KEY, "left_semi")
        .select("row.*")
    )


def _assign_duplicate_groups(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's document key and fingerprint, with its group's canonical document as ``first``."""
    hashed_docs = stage_result(
        docs.select(
            "doc_id",
            *identity(),
            fingerprint("text", config.shingle_words).alias("fingerprint"),
        )
    )
    with working_tables(docs.sparkSession) as store:
        fingerprints = store(
            hashed_docs.groupBy("fingerprint").agg(
                F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
            )
        )
        labels = connected_components(
            _find_links(fingerprints, config, store), store
        ).toDF("fingerprint", "component")
        linked = store(fingerprints.join(labels, "fingerprint"))
        canonical_docs = store(
            linked.groupBy("component").agg(F.min("first").alias("leader"))
        )
        linked_to_canonical = linked.join(canonical_docs, "component").select(
            "fingerprint", "leader"
        )
        assignments = fingerprints.join(
            linked_to_canonical, "fingerprint", "left"
        ).select("fingerprint", F.coalesce("leader", "first"))
        return hashed_docs.join(
            stage_result(assignments.toDF("fingerprint", "first")), "fingerprint"
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    shingles, counts = [], []
    for text in to_utf8_bytes(texts):
        words = text.lower().split()
        size = min(shingle_words, len(words))
        shingles.append(map(b" ".join, zip(*(words[start:] for start in range(size)))))
        counts.append(len(words) - size + 1 if words else 0)
    digests = map(
        xxhash.xxh64_intdigest, chain.from_iterable(shingles), repeat(_HASH_SEED)
    )
    hashes = Ragged.of_lengths(np.fromiter(digests, np.uint64, sum(counts)), counts)
    result = np.zeros(len(hashes), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        votes = hashes.sums(hashes.values >> bit & np.uint64(1))
        result |= (2 * votes > hashes.lengths).astype(np.uint64) << bit
    return pa.array(result.view(np.int64))


def block_masks(num_fingerprints: int, config: SimHashConfig) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius match under at least one.

    Larger inputs get more and wider masks to keep the trees small.
    """
    for matching_blocks in range(1, 5):
        num_blocks = config.radius + matching_blocks
        if num_fingerprints <= config.tree_nodes * 2 ** (
            64 * matching_blocks / num_blocks
        ):
            break
    block_bits = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(list(map(sum, combinations(block_bits, matching_blocks))), np.uint64)
        .view(np.int64)
        .tolist()
    )


def _find_links(
    fingerprints: DataFrame, config: SimHashConfig, store: Store
) -> DataFrame:
    """Find enough links to connect all distinct fingerprints within the radius of each other."""
    forests = store(_build_sharded_forests(fingerprints, config, store))
    # Each part's fingerprints probe its own trees and those of earlier parts in the same shard.
    probes = forests.selectExpr(
        "shard", "explode(sequence(0, part)) AS part", "nodes AS probes"
    )
    [total_bytes] = forests.agg(F.sum("bytes")).first()
    trees = (
        F.broadcast(forests)
        if (total_bytes or 0) <= config.broadcast_bytes
        else forests.hint("merge")
    )
    return probes.join(trees, ["shard", "part"]).mapInArrow(
        partial(_find_spanning_links, config.radius), "a long, b long"
    )


def _build_sharded_forests(
    fingerprints: DataFrame, config: SimHashConfig, store: Store
) -> DataFrame:
    """Build one row of BK-trees per shard. Shards skewed by a large near-duplicate group are split into parts."""
    num_fingerprints = fingerprints.count()
    masks = block_masks(num_fingerprints, config)
    value = F.col("fingerprint")
    keys = F.array(
        *(F.xxhash64(F.lit(mask), value.bitwiseAND(F.lit(mask))) for mask in masks)
    )
    num_shards = max(
        1, math.ceil(2 * num_fingerprints * len(masks) / config.shard_nodes)
    )
    nodes = fingerprints.select(value, F.explode(keys).alias("key")).withColumn(
        "shard", F.pmod("key", F.lit(num_shards))
    )
    num_parts = F.ceil(F.count("*") / config.shard_nodes).alias("parts")
    skewed_shards = store(nodes.groupBy("shard").agg(num_parts).filter("parts > 1"))
    return (
        nodes.join(skewed_shards, "shard", "left")
        .select(
            "shard",
            F.pmod(F.xxhash64(value), F.coalesce("parts", F.lit(1))).alias("part"),
            "key",
            value,
        )
        .groupBy("shard", "part")
        .applyInArrow(
            _build_forest,
            "shard long, part long, nodes binary, edges binary, bytes long",
        )
    )


def _build_forest(members):
    forest = BKForest.build(
        members["key"].to_numpy(), members["fingerprint"].to_numpy().view(np.uint64)
    )
    nodes = splitmix64(forest.keys, forest.fingerprints)
    edges = splitmix64(forest.edges, forest.children)
    group_key = {name: members[name][:1] for name in ("shard", "part")}
    return pa.table(
        group_key
        | {"nodes": [nodes], "edges": [edges], "bytes": [len(nodes) + len(edges)]}
    )


def _find_spanning_links(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probes, nodes, edges in zip(
            batch["probes"], batch["nodes"], batch["edges"]
        ):
            keys, probes = from_blob(probes.as_py())
            forest = BKForest(*from_blob(nodes.as_py()), *from_blob(edges.as_py()))
            values, vertex_ids = np.unique(
                np.concatenate([probes, forest.fingerprints]).view(np.int64),
                return_inverse=True,
            )
            roots = np.arange(len(values))
            for probe, node in forest.search(keys, probes, radius):
                union_sets(roots, vertex_ids[probe], vertex_ids[len(probes) + node])
            is_non_root = roots != np.arange(len(values))
            yield pa.record_batch(
                {"a": values[roots[is_non_root]], "b": values[is_non_root]}
            )
