"""Data skew tests: one synthetic row, ID included, fills a third of the table. No task may receive all its copies."""

import pytest
from pyspark.sql import functions as F

from holdfast.llm.documents import distribution_hash
from holdfast.llm.near_dedup import drop_near_duplicates
from holdfast.llm.queries import training_pieces
from holdfast.runtime import session_settings
from tests.support import collect_rows


def make_skewed_documents(spark, hot_key="0", partitions=16):
    return spark.range(6000, numPartitions=partitions).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS doc_id",
        "IF(id % 3 = 0, 'again and again', 'text ' || id) AS text",
    )


@pytest.mark.parametrize("crowded_id", ["0", "NULL"])
def test_distribution_hash_salts_duplicate_rows(spark, crowded_id):
    docs = make_skewed_documents(spark, crowded_id)
    hash_counts_df = (
        docs.select(distribution_hash(docs).alias("draw")).groupBy("draw").count()
    )
    assert collect_rows(hash_counts_df.agg(F.max("count"), F.sum("count"))) == [
        (2000 // 16, 6000)
    ]


def test_unique_row_hashes_are_independent_of_partitioning(spark):
    def collect_hashes(docs):
        return {
            row
            for row in collect_rows(docs.select("doc_id", distribution_hash(docs)))
            if row[0]
        }

    assert collect_hashes(make_skewed_documents(spark, partitions=3)) == collect_hashes(
        make_skewed_documents(spark).distinct()
    )


def test_packing_preserves_duplicate_rows(spark):
    chunks_df = (
        training_pieces(make_skewed_documents(spark))
        .drop("ids")
        .toPandas()
        .sort_values("offset")
    )
    assert (len(chunks_df), (chunks_df.doc_id == 0).sum()) == (6000, 2000)
    assert (
        chunks_df.groupby("sequence_id").length.cumsum()
        == chunks_df.offset + chunks_df.length
    ).all()


def test_near_dedup_aggregates_duplicates_before_shuffle(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(make_skewed_documents(spark))
        plan = deduped_df._jdf.queryExecution().executedPlan().toString()
        assert deduped_df.count() == 4001
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("partial_first")
    )
