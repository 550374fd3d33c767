"""Deduplicate repeated runs of lines using only DataFrame operations.

1. Assign ids to lines that occur more than once. Unique lines cannot be part of a repeat, so they split
   each document into *spans* of line ids.
2. Mark any span identical to an earlier one as a full duplicate. This removes large groups of
   duplicate documents before any suffixes are sorted.
3. Build a suffix array over the distinct spans. Each longest common prefix (LCP) interval lists all
   occurrences of one run, and all but the first are duplicates.
4. Merge overlapping duplicates into maximal runs and remove them from the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.documents import DOCUMENT_KEY, nest_with_key, identity
from holdfast.llm.staging import Store, stage_result, working_tables
from holdfast.llm.suffix_array import suffix_array
from holdfast.operators.ranking import with_position


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 1,
    runs_column: str | None = None,
) -> DataFrame:
    """Return every row with duplicate runs of lines removed from its ``text``.

    Lines are split on line feeds and compared exactly. A run is removed if the same lines start at an
    earlier position, in this or an earlier document, and they are not all blank. By default, every
    duplicate non-blank line is therefore removed regardless of length, blank lines are removed only as
    part of such a run, and the first occurrence of every line is kept. To keep short runs, increase
    ``min_lines`` or ``min_chars``, which counts each line ending as one character.

    Null texts stay null, and a text with all lines removed becomes empty. Documents are ordered by
    ``documents.identity``, so duplicate rows all get the same result. Other columns pass through
    unchanged. If set, ``runs_column`` lists the zero-based ``start`` (inclusive) and ``end`` (exclusive)
    line of each removed run, overwriting any existing column of that name.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be positive")
    with working_tables(docs.sparkSession) as store:
        runs = stage_result(
            _merge_ranges(_find_duplicate_ranges(docs, min_lines, min_chars, store))
        )
    retained_slices = F.zip_with(
        F.array_prepend("runs.end", 0),
        F.array_append("runs.start", F.size("lines")),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    docs_with_runs = nest_with_key(docs).join(runs, DOCUMENT_KEY, "left")
    docs_with_runs = docs_with_runs.withColumn(
        "lines", F.when(F.col("runs").isNotNull(), F.split("row.text", "\n"))
    )
    row = F.col("row").withField(
        "text", F.coalesce(F.array_join(F.flatten(retained_slices), "\n"), "row.text")
    )
    if runs_column:
        row = row.withField(runs_column, F.coalesce("runs", F.array()))
    return docs_with_runs.select(row.alias("row")).select("row.*")


def _find_duplicate_ranges(
    docs: DataFrame, min_lines: int, min_chars: int, store: Store
) -> DataFrame:
    """Return ``start`` to ``end`` line ranges that together cover the duplicate runs in each document."""
    meets_min_length = (F.size("lines") >= min_lines) & (F.col("chars") >= min_chars)
    spans = store(
        _find_repeated_spans(docs, store).filter(
            meets_min_length & F.array_contains("lines.has_text", True)
        )
    )
    span_key = [*DOCUMENT_KEY, "start"]
    first_spans = (
        spans.groupBy("lines")
        .agg(F.min(F.struct(*span_key)).alias("place"))
        .select("place.*", "lines")
    )
    # Assign ids in corpus order so that the earlier of two suffixes has the smaller (seq, pos).
    distinct_spans = store(
        first_spans.orderBy(*span_key).withColumn(
            "seq", F.monotonically_increasing_id()
        )
    )
    full_duplicates = spans.join(distinct_spans, span_key, "left_anti").selectExpr(
        *span_key, "start + size(lines) AS end"
    )
    symbols = distinct_spans.select("seq", F.posexplode("lines")).select(
        "seq", "pos", "col.*"
    )
    suffixes = suffix_array(symbols, store).join(
        _prefix_length_bounds(symbols, min_lines, min_chars), ["seq", "pos"]
    )
    partial_duplicates = _find_lcp_interval_duplicates(suffixes, store).join(
        distinct_spans, "seq"
    )
    return full_duplicates.union(
        partial_duplicates.selectExpr(
            *DOCUMENT_KEY, "start + pos", "int(start + pos + depth)"
        )
    )


def _find_repeated_spans(docs: DataFrame, store: Store) -> DataFrame:
    """Return each maximal span of repeated ``lines``, as ids and lengths, with its document key and ``start``."""
    line_hash = [
        F.xxhash64(F.lit(half), "line").alias(half) for half in ("high", "low")
    ]
    exploded = docs.select(*identity(), "text").select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("at", "line")
    )
    line_stats = (F.length("line") + 1).alias("chars"), F.col("line").rlike(
        r"\S"
    ).alias("has_text")
    lines = store(exploded.select(*DOCUMENT_KEY, "at", *line_hash, *line_stats))
    repeated_hashes = lines.groupBy("high", "low").count().filter("count > 1")
    line_ids = store(
        repeated_hashes.select(
            "high", "low", F.monotonically_increasing_id().alias("symbol")
        )
    )
    span_id = F.col("at") - F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("at")
    )
    return (
        lines.join(line_ids, ["high", "low"])
        .select(*DOCUMENT_KEY, "at", "symbol", "chars", "has_text")
        # Deduplicate first so that a heavily duplicated row does not skew its window partition.
        .distinct()
        .withColumn("stretch", span_id)
        .groupBy(*DOCUMENT_KEY, "stretch")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("at", "symbol", "chars", "has_text"))
            ).alias("members")
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "members[0].at AS start",
            "transform(members, line -> struct(line.symbol, line.chars, line.has_text)) AS lines",
            "aggregate(members, 0L, (total, line) -> total + line.chars) AS chars",
        )
    )


def _prefix_length_bounds(
    symbols: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Compute the ``shortest`` and ``longest`` prefix length to check for each suffix.

    A qualifying repeat is covered by its qualifying sub-runs that would no longer qualify without their
    first or their last line. There are at most two such sub-runs per line, regardless of repeat length.
    """
    forward_window = Window.partitionBy("seq").orderBy("pos")
    full_window = forward_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_chars_window = (
        Window.partitionBy("seq").orderBy("before").rangeBetween(0, min_chars - 1)
    )
    reverse_window = Window.partitionBy("seq").orderBy(F.desc("pos"))
    suffix_stats = symbols.withColumns(
        {
            "before": F.sum("chars").over(forward_window) - F.col("chars"),
            "total": F.sum("chars").over(full_window),
            "size": F.count("*").over(full_window) - F.col("pos"),
            "to_text": F.min(F.when(F.col("has_text"), F.col("pos"))).over(
                reverse_window
            )
            - F.col("pos")
            + 1,
        }
    )
    return (
        suffix_stats.withColumn(
            "shortest",
            F.greatest(
                F.count("*").over(min_chars_window), F.lit(min_lines), "to_text"
            ),
        )
        .filter(
            f"size >= {min_lines} AND total - before >= {min_chars} AND to_text IS NOT NULL"
        )
        .withColumn(
            "longest",
            F.greatest(
                "shortest", F.coalesce(F.lead("shortest").over(forward_window), "size")
            ),
        )
        .select("seq", "pos", "shortest", "longest")
    )


def _find_lcp_interval_duplicates(suffixes: DataFrame, store: Store) -> DataFrame:
    """Return the ``seq``, ``pos`` and ``depth`` of all but the first occurrence in each LCP interval."""
    depths = F.explode(F.sequence("shortest", F.least("longest", "lcp"))).alias("depth")
    pair = F.array(
        F.struct("seq", "pos"),
        F.struct(F.col("other_seq").alias("seq"), F.col("other_pos").alias("pos")),
    )
    adjacent_pairs = store(
        suffixes.filter("lcp >= shortest").select(depths, "rank", pair.alias("pair"))
    )
    # Gaps and islands: ranks are consecutive within an interval, so rank minus position identifies it.
    intervals = with_position(adjacent_pairs, [F.asc("depth"), F.asc("rank")]).groupBy(
        "depth", F.expr("rank - position")
    )
    first_occurrences = intervals.agg(
        F.min(F.array_min("pair")).alias("member")
    ).select("depth", "member.*")
    return adjacent_pairs.select("depth", F.inline("pair")).join(
        first_occurrences, ["depth", "seq", "pos"], "left_anti"
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into one sorted list of ``runs``."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn(
            "opening",
            F.when(
                prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
            ),
        )
        .withColumn("start", F.max("opening").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    )
