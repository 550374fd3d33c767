"""Exact top-k inner-product search over ball trees, one per shard of the vectors.

Shards and query blocks are hash-partitioned by id, so their size is bounded even if most vectors are
equal, and neither side is broadcast. Each block searches a growing number of shards per wave. After a
wave, each query's current k-th best score is passed to all shards in the next wave, which use it as a
pruning threshold and return only candidates that meet it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from holdfast.llm.arrays import from_blob, splitmix64
from holdfast.llm.ball_tree import BallTree, BallTreeSearch
from holdfast.llm.staging import stage_result, working_tables
from holdfast.runtime import get_shuffle_partitions, create_small_table


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings for the search. They affect performance only, never results."""

    shard_rows: int = 8192
    leaf_rows: int = 64
    block_rows: int = 2048
    wave_growth: int = 16


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own: bool = False,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact longs if
    both contain integers, otherwise doubles. Ties go to the smaller id. ``exclude_own`` skips the vector with
    the query's id. Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    hits_schema = f"query_id long, vec_id long, score {numeric_type}"
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    with working_tables(spark) as store:
        queries, vectors = store(_prepare_vectors(queries, numeric_type)), store(
            _prepare_vectors(vectors, numeric_type)
        )
        num_blocks = _num_partitions(queries, layout.block_rows)
        num_shards = _num_partitions(vectors, layout.shard_rows)
        by_shard = vectors.withColumn("shard", _hash_partition_id(num_shards)).groupBy(
            "shard"
        )
        trees = store(
            by_shard.applyInArrow(
                lambda rows: _build_tree(rows, layout.leaf_rows),
                "shard long, tree binary",
            )
        )
        top_k, wave_start = create_small_table(spark, [], f"{hits_schema}, rank int"), 0
        while wave_start < num_shards:
            wave_end = min(
                num_shards, max(wave_start + 1, wave_start * layout.wave_growth)
            )
            thresholds = top_k.filter(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "double(score) AS floor"
            )
            by_block = (
                queries.join(thresholds, "vec_id", "left")
                .withColumn("block", _hash_partition_id(num_blocks))
                .groupBy("block")
            )
            probes = (
                by_block.applyInArrow(_build_query_block, "block long, queries binary")
                .withColumn(
                    "step",
                    F.explode(F.sequence(F.lit(wave_start), F.lit(wave_end - 1))),
                )
                .select(
                    ((F.col("block") + F.col("step")) % num_shards).alias("shard"),
                    "queries",
                )
                # Probes are small but compute-heavy, so prevent Spark from coalescing small partitions.
                .repartition(min(num_shards, get_shuffle_partitions(spark)), "shard")
            )
            hits = probes.join(trees.hint("merge"), "shard").mapInArrow(
                partial(_search_batches, k, exclude_own), hits_schema
            )
            top_k = store(
                top_k.drop("rank")
                .union(hits)
                .withColumn("rank", rank)
                .filter(F.col("rank") <= k)
            )
            wave_start = wave_end
        return stage_result(top_k.select("query_id", "rank", "vec_id", "score"))


def _prepare_vectors(rows: DataFrame, numeric_type: str) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    valid_rows = rows.filter(F.col("vec_id").isNotNull() & is_finite)
    min_embedding = F.min(F.col("embedding").cast(f"array<{numeric_type}>")).alias(
        "embedding"
    )
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        min_embedding
    )


def _num_partitions(rows: DataFrame, rows_per_partition: int) -> int:
    return max(1, math.ceil(rows.count() / rows_per_partition))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _to_matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _build_tree(rows: pa.Table, leaf_rows: int) -> pa.Table:
    tree = BallTree.build(rows["vec_id"].to_numpy(), _to_matrix(rows), leaf_rows)
    return pa.table({"shard": rows["shard"][:1], "tree": [splitmix64(*tree)]})


def _build_query_block(rows):
    queries = splitmix64(
        rows["vec_id"].to_numpy(),
        _to_matrix(rows),
        rows["floor"].fill_null(-math.inf).to_numpy(),
    )
    return pa.table({"block": rows["block"][:1], "queries": [queries]})


def _search_batches(
    k: int, exclude_own: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, tree in zip(batch["queries"], batch["tree"]):
            query_ids, queries, thresholds = from_blob(block.as_py())
            search = BallTreeSearch(
                BallTree(*from_blob(tree.as_py())),
                queries,
                thresholds,
                k,
                query_ids if exclude_own else None,
            )
            query_indices, vec_ids, scores = search.run()
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_indices],
                    "vec_id": vec_ids,
                    "score": scores,
                }
            )
