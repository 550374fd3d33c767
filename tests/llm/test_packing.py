"""Test the tokenization and packing round trip, and first-fit decreasing against a linear scan of the bins."""

import os
import random
from collections import defaultdict
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import packing, tokenizing
from holdfast.llm.packing import (
    first_fit_decreasing,
    pack_documents,
    build_padded_sequences,
)
from holdfast.llm.tokenizing import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000",
    " ",
    " ",
    *"ab1'.<é£“漢🎁",
    "'s",
    " the",
    "<|endoftext|>",
]


def vocabulary(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = Encoder(Path(vocabulary(name)).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(vocabulary(name))

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
        ] == expected

    assert_token_ids_match()


def test_cached_words_are_not_retokenized_next_to_punctuation_or_newlines():
    encoder = Encoder(Path(vocabulary()).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(vocabulary())
    encoder.encode(pa.array(["Red apples, ripe pears.\nGreen plums"]))
    encoder._tokenizer = Mock(wraps=tokenizer)
    text = "Red plums, pears ripe. apples\nGreen,"
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert encoder._tokenizer.mock_calls == []


@pytest.mark.parametrize(("slots", "room"), [(1, 1000), (64, 20), (4096, 1000)])
def test_token_ids_are_correct_after_cache_eviction(slots, room, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", slots)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", room)
    encoder = Encoder(Path(vocabulary()).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(vocabulary())
    # The garbled texts are synthetic test data.
    fragments = [
        *EDGE_CASE_FRAGMENTS,
        *',;:!?")\x00',
        "\n\n",
        *(" " + "x" * length for length in range(20, 26)),
    ]
    rng = random.Random(slots)
    for _ in range(300):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12)))
            for _ in range(rng.randrange(8))
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
        ] == expected


@pytest.mark.parametrize("count", [0, 1, 64, 300])
def test_first_fit_decreasing_matches_linear_scan(count):
    lengths = random.Random(count).choices(range(1, 51), k=count)
    bin_loads = [0] * count
    expected = {}
    for item in sorted(range(count), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 50
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert dict(enumerate(zip(*first_fit_decreasing(lengths, 50)))) == expected


def test_packs_each_token_exactly_once_with_high_utilization(spark, monkeypatch):
    monkeypatch.setattr(packing, "_LOT_TOKENS", 15_000)
    texts = [
        generate_text(doc_id, int(random.Random(doc_id).expovariate(1 / 40)))
        for doc_id in range(900)
    ]
    docs = documents(spark, texts)
    packed_df = pack_documents(docs, vocabulary(), 1, capacity=128, group_size=300)
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(packed_df, 7, capacity=128).collect()
    }
    tokens_by_doc = defaultdict(list)
    for chunk in packed_df.orderBy("start").collect():
        assert (
            chunk.start == len(tokens_by_doc[chunk.doc_id])
            and chunk.offset in sequences[chunk.sequence_id].offsets
        )
        tokens_by_doc[chunk.doc_id] += unpack_token_ids(
            sequences[chunk.sequence_id].ids
        )[chunk.offset : chunk.offset + chunk.length]
    encodings = Tokenizer.from_file(vocabulary()).encode_batch(
        texts, add_special_tokens=False
    )
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(encodings)
    }
    assert all(
        unpack_token_ids(row.ids)[row.length :] == [7] * (128 - row.length)
        for row in sequences.values()
    )
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(row.length for row in sequences.values())
        > 0.98 * 128 * len(sequences)
    )
    assert_rows(
        pack_documents(
            docs.repartition(3), vocabulary(), 1, capacity=128, group_size=300
        ),
        collect_rows(packed_df),
    )


def test_packs_all_edge_case_rows(spark):
    tokenizer = Tokenizer.from_file(vocabulary())
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)) + 1)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    packed_df = pack_documents(make_edge_case_documents(spark), vocabulary(), 1)
    assert_rows(packed_df.filter("start = 0").select("doc_id", "doc_tokens"), expected)
    assert packed_df.selectExpr("sum(length)", "max(offset + length)").first() == (
        sum(n for _, n in expected),
        2048,
    )
    assert pack_documents(documents(spark, []), vocabulary(), 1).count() == 0
