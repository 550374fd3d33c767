"""Test SimHash fingerprints, BK-trees and connected components against brute-force references."""

import random
import re
import string

import numpy as np
import pytest
import xxhash

from holdfast.llm.bk_forest import BKForest
from holdfast.llm.components import connected_components
from holdfast.llm.near_dedup import (
    SimHashConfig,
    block_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from holdfast.llm.staging import working_tables
from holdfast.runtime import create_small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, collect_rows


def simhash(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_bk_forest_radius_search_matches_brute_force():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 15, 900).astype(np.uint64) << np.uint64(49))
    keys = rng.integers(-1, 2, len(values))
    forest = BKForest.build(keys, values)
    actual = [
        pair
        for probe, node in forest.search(keys, values, 3)
        for pair in zip(probe, forest.fingerprints[node])
    ]
    is_match = (np.bitwise_count(values[:, None] ^ values) <= 3) & (
        keys[:, None] == keys
    )
    assert sorted(actual) == sorted(
        (probe, values[neighbor]) for probe, neighbor in np.argwhere(is_match)
    )


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_at_least_one_block_mask_is_unaffected_by_four_bit_flips(count):
    rng = random.Random(count)
    masks = block_masks(count, SimHashConfig())
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(1000, leaf) for leaf in range(1001, 1300)]
        + [(-7, -8)]
    )
    with working_tables(spark) as store:
        actual = dict(
            collect_rows(
                connected_components(
                    create_small_table(spark, edges, "a long, b long"), store
                )
            )
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual.keys() == expected.keys()
    assert (
        len({(actual[node], expected[node]) for node in actual})
        == len(set(actual.values()))
        == 3
    )


@pytest.mark.parametrize(
    "layout", [SimHashConfig(), SimHashConfig(shard_nodes=8, broadcast_bytes=0)]
)
def test_near_duplicate_groups_match_all_pairs_comparison(spark, layout):
    rng, texts = random.Random(2), []
    for seed in range(6):
        words = generate_text(seed, 500).split()
        for _ in range(25):
            words[rng.randrange(500)] = "changed"
            texts.append(" ".join(words))
    texts += [texts[40].upper()] * 70
    hashes = list(map(simhash, texts))
    edges = [
        (a, b)
        for a in range(len(texts))
        for b in range(a)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    labels = reference_connected_components(range(len(texts)), edges)
    assert 6 < len(set(labels.values())) < len(set(hashes))
    expected = [
        (doc_id, to_signed_int64(hashes[doc_id]), labels[doc_id]) for doc_id in labels
    ]
    assert_rows(near_duplicate_groups(documents(spark, texts), layout), expected)


def test_groups_and_deduplicates_edge_case_rows(spark):
    expected = [
        (doc_id, to_signed_int64(simhash(text)), 1 if doc_id in (2, 3) else doc_id)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows(near_duplicate_groups(make_edge_case_documents(spark)), expected)
    deduped_rows = [
        row for row in dict.fromkeys(EDGE_CASE_ROWS) if row[0] not in (2, 3)
    ]
    assert_rows(
        drop_near_duplicates(make_edge_case_documents(spark)),
        collect_rows(documents(spark, deduped_rows, clashing=True)),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
