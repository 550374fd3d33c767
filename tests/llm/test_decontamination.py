"""Test window fingerprints and the multi-index against brute force, and leak detection on a synthetic benchmark."""

import random
from collections import Counter

import numpy as np
import pytest

from holdfast.llm.decontamination import (
    MatchConfig,
    drop_leaks,
    find_leaks,
    with_truncated_variants,
)
from holdfast.llm.hamming import MultiIndex, window_fingerprints
from holdfast.runtime import create_small_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, collect_rows

BENCHMARK_ITEMS = [
    generate_text(f"item {item_id}", num_words)
    for item_id, num_words in enumerate([5, 13, 40, 40, 64, 150])
]


def benchmark(spark, rows=tuple(enumerate(BENCHMARK_ITEMS))):
    return create_small_table(spark, rows, "item_id long, text string")


def test_window_fingerprints_match_bitwise_majority():
    hashes = np.random.default_rng(1).integers(0, 2**64, 150, np.uint64)
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    for size, fingerprints in window_fingerprints(
        hashes, [1, 2, 3, 4, 7, 8, 9, 31, 32, 100, 150, 151, 400]
    ):
        votes = (
            2 * bits[start : start + size].sum(axis=0) > size
            for start in range(151 - size)
        )
        assert fingerprints.tolist() == [
            sum(int(vote) << bit for bit, vote in enumerate(window)) for window in votes
        ]


@pytest.mark.parametrize("radius", [0, 3, 4, 10])
def test_multi_index_finds_all_matches_within_radius(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(30)] * 2
    bit_flips = (
        rng.sample(range(64), max(0, radius + rng.randint(-1, 1))) for _ in range(2000)
    )
    probes = [rng.choice(indexed) ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    distances = (
        (i, j, (probe ^ value).bit_count())
        for i, probe in enumerate(probes)
        for j, value in enumerate(indexed)
    )
    matches = MultiIndex(np.array(indexed, np.uint64), radius).search(
        np.array(probes, np.uint64)
    )
    assert set(matches) == {
        candidate for candidate in distances if candidate[2] <= radius
    }


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(items_per_scan=2)])
def test_locates_verbatim_and_reformatted_items(spark, matching):
    texts = [generate_text(doc_id, 300) for doc_id in range(20)]
    expected = []
    for item_id, text in enumerate(BENCHMARK_ITEMS):
        for variant in (text, text.upper().replace(" ", ",\n ")):
            prefix = "“É” " + generate_text(item_id, 7 * item_id) + ": "
            expected.append(
                (len(texts), item_id, len(prefix), len(prefix + variant), 0, 1.0)
            )
            texts.append(f"{prefix}{variant}. {generate_text(item_id, item_id)}")
    item_words = BENCHMARK_ITEMS[2].split()
    texts += [
        " ".join(item_words[:20]),
        " ".join(item_words[20:]),
        " ".join(reversed(item_words)),
    ]
    docs_df = documents(spark, texts).coalesce(1)
    assert_rows(find_leaks(docs_df, benchmark(spark), matching), expected)
    assert drop_leaks(docs_df, benchmark(spark), matching).count() == len(texts) - len(
        expected
    )


def test_verifies_edited_item_by_weighted_jaccard_similarity(spark):
    def get_shingle_weights(words):
        return {
            shingle: len("".join(shingle))
            for shingle in zip(*(words[start:] for start in range(5)))
        }

    def replace_words(interval):
        return [
            "other" if pos % interval == 30 % interval else word
            for pos, word in enumerate(BENCHMARK_ITEMS[5].split())
        ]

    item_weights = get_shingle_weights(BENCHMARK_ITEMS[5].split())
    edited_weights = get_shingle_weights(replace_words(80))
    similarity = sum(
        item_weights[shingle] for shingle in item_weights.keys() & edited_weights
    ) / sum((item_weights | edited_weights).values())
    docs_df = documents(
        spark, [" ".join(replace_words(80)), " ".join(replace_words(25))]
    )
    assert_rows(
        find_leaks(docs_df, benchmark(spark)).select("doc_id", "similarity"),
        [(0, similarity)],
    )
    assert find_leaks(docs_df, benchmark(spark), MatchConfig(radius=20)).count() == 1
    assert (
        find_leaks(
            docs_df, benchmark(spark), MatchConfig(radius=20, min_similarity=0.5)
        ).count()
        == 2
    )


def max_window_similarity(doc_words, item_words):
    def get_shingle_weights(words):
        counts = Counter(zip(*(words[start:] for start in range(5))))
        return Counter(
            {
                shingle: count * len("".join(shingle))
                for shingle, count in counts.items()
            }
        )

    item_weights = get_shingle_weights(item_words)
    windows = (
        get_shingle_weights(doc_words[start : start + len(item_words)])
        for start in range(max(1, len(doc_words) - len(item_words) + 1))
    )
    return max(
        (window & item_weights).total() / (window | item_weights).total()
        for window in windows
    )


def test_finds_all_near_duplicates_meeting_similarity_threshold(spark):
    items = [
        generate_text(f"edited {item_id}", num_words).split()
        for item_id, num_words in enumerate([15, 38, 50] * 20)
    ]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        padding = generate_text(f"around {item_id}", 12).split()
        trim = len(item) // 10
        for variant in (
            padding + item[:-trim] + padding,
            padding + item[:-trim],
            item[trim:] + padding,
            item[:9] + item[10:],
        ):
            if (similarity := max_window_similarity(variant, item)) >= 0.8:
                expected.append((len(texts), item_id, similarity))
            texts.append(" ".join(variant))
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, list(enumerate(map(" ".join, items))))
    )
    assert_rows(leaks_df.select("doc_id", "item_id", "similarity"), expected)
    assert leaks_df.filter(leaks_df.bits > MatchConfig().radius).count() > 0


def test_treats_document_shorter_than_item_as_single_window(spark):
    item_words = BENCHMARK_ITEMS[2].split()
    texts = [
        " ".join(item_words[:-1]),
        " ".join(item_words[:20]),
        " ".join(item_words[:4]),
    ]
    leaks_df = find_leaks(documents(spark, texts).coalesce(1), benchmark(spark))
    assert_rows(
        leaks_df.drop("bits"),
        [(0, 2, 0, len(texts[0]), max_window_similarity(item_words[:-1], item_words))],
    )


def test_finds_item_with_inner_lines_removed(spark):
    items_df = benchmark(
        spark,
        [
            (1, "\n".join(BENCHMARK_ITEMS[:3])),
            (2, f"Question:\n{BENCHMARK_ITEMS[3]}\nPick one of these."),
        ],
    )
    docs_df = documents(
        spark,
        [
            f"Quoted: {BENCHMARK_ITEMS[0]}\n{BENCHMARK_ITEMS[2]}",
            "Question:\nPick one of these.",
        ],
    )
    assert_rows(
        find_leaks(docs_df, with_truncated_variants(items_df)).select(
            "doc_id", "item_id", "similarity"
        ),
        [(0, 1, 1.0)],
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    words = LONG_TEXT.split()
    edge_case_items = [
        (1, None),
        (2, ""),
        (3, "One"),
        (None, generate_text(8, 40)),
        *[(4, generate_text(7, 40))] * 2,
    ]
    items_df = benchmark(
        spark,
        [
            *edge_case_items,
            (5, " ".join(words[32_750:32_790])),
            (6, " ".join(words[-30:])),
        ],
    )
    leaks_df = find_leaks(make_edge_case_documents(spark), items_df).select(
        "doc_id", "item_id"
    )
    assert_rows(
        leaks_df, [(None, None), (7, 4), (7, 4), (2**63 - 1, 5), (2**63 - 1, 6)]
    )
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if row[1] not in (generate_text(7, 40), generate_text(8, 40), LONG_TEXT)
    ]
    assert_rows(
        drop_leaks(make_edge_case_documents(spark), items_df),
        collect_rows(documents(spark, clean_rows, clashing=True)),
    )
    assert drop_leaks(
        make_edge_case_documents(spark), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert find_leaks(documents(spark, []), items_df).count() == 0
