"""Quality filter that rejects the documents with the highest perplexity under a model trained on trusted text.

Perplexities are not comparable across languages, so each language has its own threshold (Wenzek et al. 2020).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import kneser_ney
from holdfast.llm.documents import labelled_sample
from holdfast.llm.staging import working_tables
from holdfast.operators.ranking import with_position
from holdfast.runtime import broadcast_small


def train(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000, order: int = 3
) -> kneser_ney.Model:
    """Train a model on the full, distinct texts of at most ``max_documents`` documents whose ``quality`` label is 1.

    The model is a distributed table, so ``max_documents`` is limited only by the cluster's disk space.
    """
    trusted_labels = labels.filter(F.col("quality") == 1).select(
        "doc_id", F.col("quality").alias("label")
    )
    return kneser_ney.train(labelled_sample(docs, trusted_labels, max_documents), order)


def classify(
    docs: DataFrame, model: kneser_ney.Model, quantile: float = 0.9
) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, language ``threshold`` and ``keep``.

    The threshold is the exact quantile over the language's documents with at least one word: the lowest
    perplexity that this fraction of them does not exceed. Ties at the threshold are kept. Null and empty
    texts are rejected. A null ``lang`` is treated as a separate language, and null ids are preserved. Rows
    are deduplicated by id, language and text. Other columns are ignored.
    """
    if not 0 < quantile <= 1:
        raise ValueError("the quantile must be above 0 and at most 1")
    spark = docs.sparkSession
    partition_cols = ["lang_key", "has_words"]
    with working_tables(spark) as store:
        scored = store(kneser_ney.compute_perplexities(docs, model))
        keyed = scored.withColumns(
            {"lang_key": F.xxhash64("lang"), "has_words": F.col("n_tokens") > 1}
        )
        ranked = with_position(
            keyed, [F.asc("perplexity"), F.asc("doc_id")], partition_cols
        )
    is_quantile = F.col("position") == F.ceil(
        F.col("population") * F.lit(Decimal(str(quantile)))
    )
    thresholds = ranked.filter(is_quantile & F.col("has_words")).selectExpr(
        *partition_cols, "perplexity AS threshold"
    )
    return ranked.join(broadcast_small(thresholds), partition_cols, "left").select(
        *scored.columns,
        "threshold",
        F.expr("(perplexity <= threshold) IS TRUE").alias("keep"),
    )
