"""Queries that apply the operators, with their production settings, to the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import language, maxent, quality, toxicity
from holdfast.llm.decontamination import find_leaks
from holdfast.llm.documents import read
from holdfast.llm.line_dedup import drop_repeated_lines
from holdfast.llm.near_dedup import near_duplicate_groups
from holdfast.llm.packing import pack_documents
from holdfast.llm.search import top_inner_products

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents whose id hashes to the given fold. A null id matches no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a maximum-entropy model trained with 1/7 of the corpus held out."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = maxent.train(docs.filter(~held_out))
    extra_columns = {
        "held_out": held_out,
        "train_tokens": F.lit(model.tokens).cast("long"),
    }
    scores = maxent.score(docs, model).withColumns(extra_columns)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and pack the token ids into sequences. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    return pack_documents(
        docs,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
        END_OF_DOCUMENT,
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    packed = training_pieces(read(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated line runs, keeping the first occurrence, and return each text with its deletion counts."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, runs_column="runs").selectExpr(
        "doc_id",
        "text",
        "size(runs) AS deleted_runs",
        "aggregate(runs, 0, (lines, run) -> lines + run.end - run.start) AS deleted_lines",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 1/4 of the corpus held out from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = language.train(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        language.identify_language(model).alias("found"),
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every occurrence of a benchmark item in the documents."""
    return find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, after quantizing to steps of 1/256."""
    quantize_sql = "transform(embedding, x -> IF(abs(double(x)) < double('inf'), floor(256 * double(x)), NULL))"
    vectors = read(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantize_sql} AS embedding"
    )
    return top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, exclude_own=True
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and flagged passages, with 1/5 held out from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.train(docs, read(spark, data_dir, "labels").filter(~held_out))
    assessed = docs.select("doc_id", toxicity.assess(model).alias("found"))
    predicted = (F.col("found.score") >= 0.5).cast("int").alias("predicted")
    return assessed.select(
        "doc_id", held_out.alias("held_out"), "found.score", predicted, "found.passages"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it passes the quality filter."""
    docs = read(spark, data_dir, "documents")
    return quality.classify(docs, quality.train(docs, read(spark, data_dir, "labels")))
