"""Exact row numbers, ranks and running totals without a window over an entire group.

Rows are range-partitioned and sorted, and each partition is offset by the totals of those before it.
``by`` defines a few large groups, such as cutoffs or strategies, each spanning many partitions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from holdfast.runtime import collect_small, materialize, create_small_table


def ranking_order(score_col: str, *tiebreakers: str) -> list[Column]:
    """Return the sort order: score descending with nulls last, then ``customer_id`` and ``tiebreakers`` ascending."""
    return [
        F.desc_nulls_last(score_col),
        F.asc("customer_id"),
        *map(F.asc, tiebreakers),
    ]


def with_position(
    df: DataFrame, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the group size as ``population``.

    ``order_by`` must be unique within each group, which also spreads tied scores across partitions.
    """
    sorted_df = _sorted_slices(df, order_by, by, {"rows": F.lit(1)})
    position = F.col("_rows_before") + F.col("_row") - F.col("_first_row") + 1
    return sorted_df.select(
        *df.columns,
        position.alias("position"),
        F.col("_rows_total").alias("population"),
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    count_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``<name>_so_far``, including the current row, for each integer column in ``count_cols``."""
    sorted_df = _sorted_slices(
        df, order_by, by, {name: F.col(name) for name in count_cols}
    )
    partition_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.select(
        *df.columns,
        *(
            (F.col(f"_{name}_before") + F.sum(name).over(partition_window)).alias(
                f"{name}_so_far"
            )
            for name in count_cols
        ),
    )


def top_rows(
    df: DataFrame, limit: int, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    For small limits, Spark keeps only the top rows of each partition before shuffling. Limits above
    ``windowGroupLimitThreshold`` use the distributed row numbers from :func:`with_position` instead.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > threshold:
        ranked = with_position(df, order_by, by).drop("population")
    else:
        candidates = df if by else df.orderBy(*order_by).limit(limit)
        ranked = candidates.withColumn(
            "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    return ranked.filter(F.col("position") <= limit).withColumn(
        "position", F.col("position").cast("long")
    )


def with_percentile_ranks(
    df: DataFrame, rank_cols: dict[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ascending percentile ranks in (0, 1], averaging ties; ``rank_cols`` maps output to source columns.

    ``customer_id`` must be unique within a group. Null values get a null rank. Each rank comes
    with ``<rank>_points``, an integer equal to twice the unscaled rank, for exact comparisons.

    Each value is ranked twice, breaking ties by ascending and by descending ID. A row's two positions
    sum to the first plus the last position among its tied rows, so equal values never have to be
    shuffled to a single task.
    """
    customer_id = F.col("customer_id")
    sort_key_structs = [
        F.struct(
            F.lit(2 * i + direction).alias("lane"),
            F.col(value_col).alias("value"),
            tiebreaker.alias("tie"),
        )
        for i, value_col in enumerate(rank_cols.values())
        for direction, tiebreaker in enumerate(
            (customer_id, F.bitwise_not(customer_id))
        )
    ]
    exploded = df.select(*by, F.inline(F.array(*sort_key_structs))).filter(
        F.col("value").isNotNull()
    )
    positions = with_position(exploded, [F.asc("value"), F.asc("tie")], [*by, "lane"])
    original_id = F.when(F.col("lane") % 2 == 0, F.col("tie")).otherwise(
        F.bitwise_not("tie")
    )
    rank_aggs = []
    for i, name in enumerate(rank_cols):
        matches_col = F.col("lane").between(2 * i, 2 * i + 1)
        points = F.sum(F.when(matches_col, F.col("position")))
        rank_aggs += [
            (points / F.sum(F.when(matches_col, F.col("population")))).alias(name),
            points.alias(f"{name}_points"),
        ]
    ranked = positions.groupBy(*by, original_id.alias("customer_id")).agg(*rank_aggs)
    return df.join(ranked, [*by, "customer_id"], "left")


def _sorted_slices(
    df: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str],
    count_exprs: dict[str, Column],
) -> DataFrame:
    """Sort into range partitions and add each group's counts, summed over preceding partitions and overall."""
    # Range partition bounds are sampled, so materialize to keep them consistent across both reads.
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*by, *order_by).withColumns(id_cols))
    # Groups are contiguous, so this has at most one row per partition plus one per group.
    partition_stats = sorted_df.groupBy(*by, "_slice").agg(
        F.min("_row").alias("_first_row"),
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items()),
    )
    running_totals = defaultdict(lambda: (0,) * len(count_exprs))
    partition_starts = []
    for stats in sorted(collect_small(partition_stats), key=lambda row: row["_slice"]):
        group_key = stats[: len(by)]
        partition_starts.append(
            (
                group_key,
                (stats["_slice"], stats["_first_row"], *running_totals[group_key]),
            )
        )
        running_totals[group_key] = tuple(
            subtotal + stats[name]
            for subtotal, name in zip(running_totals[group_key], count_exprs)
        )
    count_fields = [
        StructField(f"_{name}_{suffix}", LongType())
        for suffix in ("before", "total")
        for name in count_exprs
    ]
    offsets = create_small_table(
        df.sparkSession,
        [
            (*group_key, *start, *running_totals[group_key])
            for group_key, start in partition_starts
        ],
        StructType(partition_stats.schema.fields[: len(by) + 2] + count_fields),
    )
    return sorted_df.join(F.broadcast(offsets), [*by, "_slice"])
