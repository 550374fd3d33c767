"""Test the suffix array and line deduplication against brute force."""

import random
from itertools import takewhile

import pytest

from holdfast.llm.line_dedup import drop_repeated_lines
from holdfast.llm.staging import working_tables
from holdfast.llm.suffix_array import suffix_array
from holdfast.runtime import create_small_table
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, collect_rows


def brute_force_line_dedup(texts, min_lines, min_chars):
    seen, results = set(), []
    for text in texts:
        lines, deleted_positions = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + min_lines, len(lines) + 1):
                run = tuple(lines[start:end])
                if (
                    run in seen
                    and "".join(run).strip()
                    and sum(len(line) + 1 for line in run) >= min_chars
                ):
                    deleted_positions.update(range(start, end))
                seen.add(run)
        results.append(
            "\n".join(
                line for pos, line in enumerate(lines) if pos not in deleted_positions
            )
        )
    return results


def test_suffix_ranks_and_lcp_match_naive_sort(spark, many_partitions):
    rng = random.Random(1)
    sequences = [rng.choices((-5, 0, 9), k=rng.randint(1, 25)) for _ in range(30)]
    sequences += [
        [0] * 21,
        [0] * 16,
        sequences[0],
        sequences[1] + [9],
        [9] + sequences[2],
        [-5, 9] * 9,
    ]
    rows = [
        (seq, pos, symbol)
        for seq, symbols in enumerate(sequences)
        for pos, symbol in enumerate(symbols)
    ]
    sorted_suffixes = sorted((sequences[seq][pos:], seq, pos) for seq, pos, _ in rows)
    expected = [
        (
            rank,
            seq,
            pos,
            *prev_location,
            len(
                list(
                    takewhile(lambda pair: pair[0] == pair[1], zip(suffix, prev_suffix))
                )
            ),
        )
        for rank, ((suffix, seq, pos), (prev_suffix, *prev_location)) in enumerate(
            zip(sorted_suffixes, [([], None, None), *sorted_suffixes]), 1
        )
    ]
    with working_tables(spark) as store:
        assert_rows(
            suffix_array(
                create_small_table(spark, rows, "seq long, pos int, symbol long"), store
            ),
            expected,
        )


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 1), (1, 14), (3, 8)])
def test_removes_duplicate_runs_and_keeps_first_occurrence(
    spark, many_partitions, min_lines, min_chars
):
    rng = random.Random(min_lines)
    shared_lines = ["", "a", "bb", "cccc", "d" * 7, "e" * 15]
    texts = [
        "\n".join(
            rng.choice([*shared_lines, f"only {doc_id} {line_no}"])
            for line_no in range(rng.randint(1, 30))
        )
        for doc_id in range(60)
    ]
    texts += [texts[3]] * 30 + ["x\n" + texts[4], "\n".join(["a"] * 15)]
    result_df = drop_repeated_lines(documents(spark, texts), min_lines, min_chars)
    assert_rows(
        result_df.select("doc_id", "text"),
        list(enumerate(brute_force_line_dedup(texts, min_lines, min_chars))),
    )


def test_removes_isolated_short_duplicates_and_keeps_paragraph_breaks(spark):
    boilerplate = ["All rights reserved."] * 30 + ["Menu", "Menu", "x", "x"]
    texts = [
        f"title {doc_id}\n\n \r\nbody {doc_id}\n{line}\nend {doc_id}"
        for doc_id, line in enumerate(boilerplate)
    ]
    expected = [
        (
            doc_id,
            (
                texts[doc_id].replace(f"\n{line}\n", "\n")
                if line in boilerplate[:doc_id]
                else texts[doc_id]
            ),
        )
        for doc_id, line in enumerate(boilerplate)
    ]
    assert_rows(
        drop_repeated_lines(documents(spark, texts)).select("doc_id", "text"), expected
    )


def test_preserves_edge_case_rows_and_reports_maximal_runs(spark):
    line_a = generate_text(1, 20)
    line_b = generate_text(2, 20)
    extra_rows = [
        (20, f"{line_a}\nok\n{line_b}\nbye"),
        (21, f"new\n{line_a}\nok\n{line_b}\nother\nbye"),
        (None, LONG_TEXT),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + extra_rows, clashing=True)
    expected_df = documents(
        spark,
        [*EDGE_CASE_ROWS, extra_rows[0], (21, "new\nother"), (None, "")],
        clashing=True,
    )
    result_df = drop_repeated_lines(docs_df, runs_column="deleted")
    assert result_df.columns == [*docs_df.columns, "deleted"]
    assert_rows(
        result_df.drop("deleted", "n_chars"), collect_rows(expected_df.drop("n_chars"))
    )
    deleted_runs_df = result_df.selectExpr("doc_id", "inline(deleted)")
    assert_rows(deleted_runs_df, [(21, 1, 4), (21, 5, 6), (None, 0, 800)])


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
