"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR contains ``documents.parquet`` and ``benchmark.parquet``. Each stage takes the session, the
previous stage's output, and that directory. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import language
from holdfast.llm.decontamination import drop_leaks, with_truncated_variants
from holdfast.llm.documents import read
from holdfast.llm.line_dedup import drop_repeated_lines
from holdfast.llm.near_dedup import drop_near_duplicates
from holdfast.llm.queries import training_pieces
from holdfast.llm.staging import stage_result
from holdfast.runtime import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and drop texts that clearly match no language or have no letters."""
    return language.filter_by_language_score(docs, language.train(docs))


def cut_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first copy, then drop null or blank texts and update ``n_chars``."""
    deduplicated_df = drop_repeated_lines(docs).filter(F.col("text").rlike(r"\S"))
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near duplicates and duplicate rows, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, even one truncated by line dedup. Null and empty texts are kept."""
    return drop_leaks(docs, with_truncated_variants(read(spark, data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks into sequences of 2048 tokens."""
    return training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared directory."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stage_result(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
