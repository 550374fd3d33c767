"""Build a suffix array over many integer sequences by distributed prefix doubling, using only DataFrame operations.

Implements Manber and Myers (1993) with the discarding technique of Dementiev et al. (2008). Windows
never span more than one sequence. Equal prefixes are grouped only in partial aggregates and in joins of
materialized tables, where Spark can split skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.staging import Store
from holdfast.operators.ranking import with_position

_END_SENTINEL = -(2**63)


def suffix_array(symbols: DataFrame, store: Store) -> DataFrame:
    """Return one row per suffix, identified by ``seq`` and start ``pos``, with its 1-based lexicographic ``rank``.

    ``lcp`` is the length of the longest common prefix with the previous suffix in rank order, which starts at
    ``other_pos`` of ``other_seq``. ``symbols`` is a materialized table of ``seq``, ``pos`` (contiguous from 0)
    and a long ``symbol``. Ties between equal suffixes are broken by ``seq``.
    """
    ranked = with_position(
        _compute_prefix_ranks(symbols, store), [F.asc("names"), F.asc("seq")]
    )
    suffixes = ranked.select(
        F.col("position").alias("rank"), "seq", "pos", "size", "names"
    )
    predecessors = suffixes.selectExpr(
        "rank + 1 AS rank",
        "seq AS other_seq",
        "pos AS other_pos",
        "names AS other_names",
    )
    return _with_lcp(suffixes.join(predecessors, "rank", "left"), symbols, store)


def _compute_prefix_ranks(symbols: DataFrame, store: Store) -> DataFrame:
    """Compute each suffix's ``size`` and the order-preserving ranks (``names``) of its first 1, 2, 4, ... symbols.

    A suffix is marked ``settled`` and gets no more ranks once its prefix is unique or extends past its end.
    A sequence is excluded from further iterations when all its suffixes are settled.
    """
    seq_window = Window.partitionBy("seq")
    suffixes = symbols.select(
        "seq",
        "pos",
        (F.count("*").over(seq_window) - F.col("pos")).alias("size"),
        F.col("symbol").alias("name"),
        F.array("symbol").alias("names"),
        F.lit(False).alias("settled"),
    )
    finished, prefix_length = [], 1
    while True:
        next_rank = F.lead("name", prefix_length, _END_SENTINEL).over(
            seq_window.orderBy("pos")
        )
        paired = store(
            suffixes.withColumns(
                {"following": next_rank, "done": F.bool_and("settled").over(seq_window)}
            )
        )
        finished.append(paired.filter("done").select("seq", "pos", "size", "names"))
        active = paired.filter("NOT done")
        if active.isEmpty():
            return reduce(DataFrame.union, finished)
        # Generated ids increase with the sort order. Materialize them so recomputation cannot change them.
        rank_pairs = (
            active.groupBy("name", "following").count().orderBy("name", "following")
        )
        rank_pairs = store(
            rank_pairs.withColumn("pair", F.monotonically_increasing_id())
        )
        prefix_length *= 2
        suffixes = active.join(rank_pairs, ["name", "following"]).selectExpr(
            "seq",
            "pos",
            "size",
            "pair AS name",
            "IF(settled, names, array_append(names, pair)) AS names",
            f"settled OR count = 1 OR size < {prefix_length} AS settled",
        )


def _with_lcp(suffix_pairs: DataFrame, symbols: DataFrame, store: Store) -> DataFrame:
    """Add the ``lcp`` column. Adjacent suffixes that share k prefix ranks have an LCP in [2^(k-1), 2^k).

    Only that range is compared. The comparison is skipped if the pair continues the pair one position earlier,
    since both common prefixes then end at the same position (Karkkainen, Manzini and Puglisi 2009).
    """
    seq_window = Window.partitionBy("seq").orderBy("pos")
    shared_ranks_sql = (
        "size(filter(zip_with(names, other_names, (a, b) -> a = b), same -> same))"
    )
    alignment = F.struct(
        "other_seq", (F.col("other_pos") - F.col("pos")).alias("shift")
    )
    is_continuation = (
        F.lag(F.when(F.col("at_least") > 0, alignment))
        .over(seq_window)
        .eqNullSafe(alignment)
    )
    lcp_bounds = store(
        suffix_pairs.withColumn(
            "equal", F.col("names").eqNullSafe(F.col("other_names"))
        )
        .withColumn(
            "at_least",
            F.expr(
                f"IF(equal, size, shiftleft(1L, greatest({shared_ranks_sql}, 0)) div 2)"
            ),
        )
        .withColumn("open", F.expr("NOT equal AND at_least > 1") & ~is_continuation)
        .drop("names", "other_names")
    )
    current_symbols = symbols.selectExpr("seq", "pos AS here", "symbol")
    other_symbols = symbols.selectExpr(
        "seq AS other_seq", "pos AS there", "symbol AS other_symbol"
    )
    mismatches = (
        lcp_bounds.filter("open")
        .withColumn(
            "step", F.expr("explode(sequence(at_least, least(2 * at_least - 1, size)))")
        )
        .selectExpr(
            "seq", "pos", "other_seq", "pos + step AS here", "other_pos + step AS there"
        )
        .join(current_symbols, ["seq", "here"], "left")
        .join(other_symbols, ["other_seq", "there"], "left")
        .filter("(symbol = other_symbol) IS NOT TRUE")
        .groupBy("seq", "pos")
        .agg(F.min("here").alias("mismatch"))
    )
    # Within a sequence, the end position of the common prefix is non-decreasing.
    prefix_end = F.max(F.coalesce("mismatch", F.col("pos") + F.col("at_least"))).over(
        seq_window
    )
    with_mismatches = lcp_bounds.join(mismatches, ["seq", "pos"], "left")
    return with_mismatches.select(
        "rank",
        "seq",
        "pos",
        "other_seq",
        "other_pos",
        (prefix_end - F.col("pos")).alias("lcp"),
    )
