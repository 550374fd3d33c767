"""Test the built-in queries and the pipeline on the sample corpus."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from holdfast.llm import queries, queries_sql
from holdfast.llm.staging import stage_result
from tests import brute_force
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, collect_rows

QUERIES = (
    corpus_pipeline.run,
    queries.deduplicated_lines,
    queries.language_model_scores,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.packing_manifest,
    queries.document_languages,
    queries.benchmark_leaks,
    queries.nearest_embeddings,
    queries.toxicity_scores,
)


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    """Yield a function that returns a query's result. Queries run concurrently, as one alone leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(query, spark, sample_dir) for query in QUERIES}
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def corpus(sample_dir):
    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs.merge(labels, "left").assign(
        crc=[zlib.crc32(b"%d" % doc_id) for doc_id in docs.doc_id]
    )


@pytest.fixture
def beside_corpus(result, corpus):
    def join_with_corpus(query):
        joined_df = corpus.merge(
            result(query).toPandas(),
            on="doc_id",
            suffixes=("", "_after"),
            validate="1:1",
        )
        assert len(joined_df) == len(corpus)
        return joined_df

    return join_with_corpus


def test_language_model_scores(result, corpus, beside_corpus):
    with duckdb.connect() as connection:
        connection.register("documents", corpus)
        connection.register(
            "folds", corpus[["doc_id"]].assign(held_out=corpus.crc % 7 == 2)
        )
        expected = connection.sql(queries_sql.UNIGRAM_SCORES).fetchall()
    assert_rows(result(queries.language_model_scores).drop("score"), expected)
    held_out_df = beside_corpus(queries.language_model_scores).query("held_out")
    assert (held_out_df.score > held_out_df.base_score).mean() > 0.95


def test_nearest_embeddings(result, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_rows(
            result(queries.nearest_embeddings),
            connection.sql(queries_sql.NEAREST_EMBEDDINGS).fetchall(),
        )


def test_packing_manifest(result, corpus):
    chunks_df = result(queries.packing_manifest).toPandas().sort_values("offset")
    assert set(chunks_df.doc_id) == set(corpus.doc_id)
    assert (
        chunks_df.groupby("doc_id").length.transform("sum") == chunks_df.doc_tokens
    ).all()
    assert (
        chunks_df.groupby("sequence_id").length.cumsum()
        == chunks_df.offset + chunks_df.length
    ).all()
    sequence_lengths = chunks_df.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.995 * 2048


def test_exact_duplicates_share_component_and_have_lines_removed(beside_corpus):
    assert (
        beside_corpus(queries.near_duplicates).groupby("text").component_id.nunique()
        == 1
    ).all()
    df = beside_corpus(queries.deduplicated_lines).sort_values("doc_id")
    assert set(df[df.text.duplicated() & (df.n_chars >= 50)].text_after) == {""}
    assert ((df.text == df.text_after) == (df.deleted_lines == 0)).all()
    assert set(df.text.str.split("\n").explode()) | {""} == set(
        df.text_after.str.split("\n").explode()
    )


def test_document_languages(beside_corpus):
    df = beside_corpus(queries.document_languages)
    assert (df.held_out == (df.crc % 4 == 2)).all()
    assert (df.lang == df.lang_pred)[df.held_out].mean() > 0.99


def test_benchmark_leaks(result, corpus, sample_dir):
    benchmark_df = pd.read_parquet(f"{sample_dir}/benchmark.parquet")
    pairs = (
        (doc, item) for item in benchmark_df.itertuples() for doc in corpus.itertuples()
    )
    exact_matches = {
        (doc.doc_id, item.item_id) for doc, item in pairs if item.text in doc.text
    }
    actual = set(
        collect_rows(result(queries.benchmark_leaks).select("doc_id", "item_id"))
    )
    assert exact_matches <= actual and 0 < len(actual) <= 1.1 * len(exact_matches)


def test_toxicity_scores(beside_corpus):
    df = beside_corpus(queries.toxicity_scores)
    assert (df.held_out == (df.crc % 5 == 0)).all() and (
        df.predicted == (df.score >= 0.5)
    ).all()
    held_out_df = df[df.held_out & df.toxic.notna()]
    assert (
        brute_force.roc_auc(held_out_df.score, held_out_df.toxic) > 0.8
        and (held_out_df.predicted == held_out_df.toxic).mean() > 0.95
    )


def test_quality_verdicts(beside_corpus):
    keep_rates = beside_corpus(queries.quality_verdicts).groupby("quality").keep.mean()
    assert keep_rates[0] < 0.35 and keep_rates[1] > 0.99


def test_pipeline_packs_only_clean_documents(result, corpus):
    packed_doc_ids = {
        doc_id
        for (doc_id,) in collect_rows(result(corpus_pipeline.run).select("doc_id"))
    }
    assert not corpus[corpus.doc_id.isin(packed_doc_ids)].text.duplicated().any()
    assert 0.85 * len(corpus) < len(packed_doc_ids) < corpus.text.nunique()


def test_each_stage_drops_expected_rows_from_edge_case_input(spark, sample_dir):
    benchmark_text = pd.read_parquet(f"{sample_dir}/benchmark.parquet").text[0]
    clean_rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 10, 100)
    ]
    dirty_rows = [
        (200, f"{generate_text(200, 30)}\n{clean_rows[0][1]}"),
        (201, clean_rows[2][1].upper()),
        (202, f"{generate_text(202, 400)} {benchmark_text}"),
        (203, clean_rows[4][1]),
    ]
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS[:4], *EDGE_CASE_ROWS[6:], *clean_rows, *dirty_rows],
        clashing=True,
    )
    expected_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stage_result(stage(spark, docs, sample_dir))
        dropped_ids.append(
            sorted(
                doc_id
                for (doc_id,) in input_docs.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            )
        )
        assert docs.dtypes == expected_dtypes
    assert dropped_ids == [[1, 2, 3, 4], [203], [7, 201], [202]]
    assert_rows(
        docs.where("doc_id = 200").select("text", "n_chars"),
        [(generate_text(200, 30), len(generate_text(200, 30)))],
    )
    assert (
        corpus_pipeline.pack_sequences(spark, docs, sample_dir)
        .where("start = 0")
        .count()
        == docs.count()
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_input(spark, sample_dir, stage):
    assert stage_result(stage(spark, documents(spark, []), sample_dir)).count() == 0
