"""Split CSV files into raw text records, handling line breaks inside quoted fields.

With Spark's built-in multiline reader, one unmatched quote can consume the rest of a file, and line endings
inside fields are altered. This reader joins lines only if they form a single well-formed record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.records import RECORD_HEAD, RECORD_TAIL, matches, record_pattern
from holdfast.operators.ranking import with_position, with_running_totals
from holdfast.operators.skew import KeySet
from holdfast.runtime import new_scratch_path

# A quoted field that stays open for more lines than this is treated as malformed.
_MAX_RECORD_LINES = 100_000

_OPENS_QUOTED_FIELD = matches("record_text", RECORD_HEAD)
_CLOSES_QUOTED_FIELD = matches("record_text", rf"{RECORD_TAIL}\r?")


def read_records(
    spark: SparkSession, path: str, num_fields: int, partition_schema: str | None = None
) -> DataFrame:
    """Read one ``record_text`` row per CSV record or malformed line, along with the declared partition columns.

    Large files are split across tasks even if they contain quoted line breaks. Only the lines spanned by
    a multiline record are grouped together.
    """
    schema = ", ".join(filter(None, ("record_text string", partition_schema)))
    raw_df = spark.read.schema(schema).text(path, lineSep="\n")
    lines = raw_df.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.file_block_start AS block"
    )
    closes_field = F.contains("record_text", F.lit('"')) & F.expr(_CLOSES_QUOTED_FIELD)
    multiline_files = KeySet(lines.filter(closes_field).select("file").distinct())
    records = multiline_files.drop(lines).select(*raw_df.columns)
    if multiline_files.count:
        numbered = _add_line_numbers(
            multiline_files.keep(
                lines.withColumn("place", F.monotonically_increasing_id())
            )
        )
        multiline = _assemble_multiline_records(
            numbered, num_fields, raw_df.columns[1:]
        )
        single_line = numbered.join(
            multiline.selectExpr("explode(sequence(start, end)) AS line"),
            "line",
            "left_anti",
        )
        records = records.union(single_line.select(*raw_df.columns)).union(
            multiline.select(*raw_df.columns)
        )
    strip_cr_expr = r"IF(endswith(record_text, '\r'), left(record_text, length(record_text) - 1), record_text)"
    return records.withColumn("record_text", F.expr(strip_cr_expr))


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a consecutive ``line`` number across all files. ``place`` must be consecutive within each block."""
    # Materialize the ``place`` IDs, since a rescan with different input splits would generate different ones.
    lines = _stored(lines)
    blocks = lines.groupBy("file", "block").agg(
        F.count("*").alias("lines"), F.max("place").alias("last")
    )
    running_counts = with_running_totals(
        blocks, [F.asc("file"), F.asc("block")], ["lines"]
    )
    offsets = _stored(
        running_counts.selectExpr("file", "block", "lines_so_far - last AS shift")
    )
    return lines.join(offsets, ["file", "block"]).withColumn(
        "line", F.col("place") + F.col("shift")
    )


def _find_record_ranges(lines: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Find each candidate record's ``start`` and ``end`` by pairing successive lines with an odd quote count."""
    unbalanced = lines.filter(F.regexp_count("record_text", F.lit('"')) % 2 == 1)
    flagged = unbalanced.selectExpr(
        "file",
        "line",
        *partition_cols,
        f"{_OPENS_QUOTED_FIELD} AS opens",
        f"{_CLOSES_QUOTED_FIELD} AS ends",
    )
    ranked = with_position(flagged, [F.asc("line")])
    starts = ranked.filter("opens").selectExpr(
        "file", "position AS pair", "line AS start", *partition_cols
    )
    ends = ranked.filter("ends").selectExpr(
        "file", "position - 1 AS pair", "line AS end"
    )
    return _stored(
        starts.join(ends, ["file", "pair"])
        .filter(f"end - start <= {_MAX_RECORD_LINES}")
        .drop("file")
    )


def _assemble_multiline_records(
    lines: DataFrame, num_fields: int, partition_cols: list[str]
) -> DataFrame:
    """Assemble well-formed multiline records, each with its ``start`` and ``end`` line number."""
    ranges = _find_record_ranges(lines, partition_cols)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "record_text")))
    records = _stored(
        lines.select("line", "record_text")
        .join(ranges.withColumn("line", F.explode(F.sequence("start", "end"))), "line")
        .groupBy(*ranges.columns)
        .agg(F.array_join(sorted_lines["record_text"], "\n").alias("record_text"))
        .filter(matches("record_text", rf"{record_pattern(num_fields)}\r?"))
    )
    # A line cannot both end one record and start the next, so keep every other range in a chain of overlapping ones.
    chains = with_position(records.select("pair"), [F.asc("pair")]).selectExpr(
        "pair", "pair - position AS chain"
    )
    chain_starts = chains.groupBy("chain").agg(F.min("pair").alias("origin"))
    overlapping = _stored(
        chains.join(_stored(chain_starts), "chain")
        .filter("(pair - origin) % 2 = 1")
        .select("pair")
    )
    return records.join(overlapping, "pair", "left_anti")


def _stored(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as scratch Parquet so Spark knows its actual size and broadcasts it only if small."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
