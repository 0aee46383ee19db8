"""Tests that backtracking BPE matches rank-ordered merging and round-trips through decoding."""

import hashlib
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mortise.llm.bpe import BacktrackingEncoder, Codec, decode_ids, encode_texts
from mortise.llm.vocabulary import (
    BYTE_LEVEL_FILE,
    WORD_LEVEL_FILE,
    library_encoder,
    read_tokenizer,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_library,
    prose,
    tokenizer,
)
from tests.support.frames import get_physical_plan, collect_sorted_rows

_EDGE_CASE_FRAGMENTS = [
    *" \n\t'.,!sa1é",
    "\xa0",
    "\u2003",
    "\u0301",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join),
    max_size=4,
)


@pytest.fixture(scope="module")
def codec() -> Codec:
    return Codec(read_tokenizer(BYTE_LEVEL_FILE))


def apply_merges_by_rank(word: str, merges: list[list[str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index([*p]), n)
        for n, p in enumerate(pairwise(tokens))
        if [*p] in merges
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


def test_backtracking_matches_merging_by_rank_for_random_vocabularies():
    rng = random.Random(1)
    for _ in range(150):
        tokens, merges = list("abc"), []
        while len(merges) < 25:
            pair = rng.choices(tokens, k=2)
            if "".join(pair) not in tokens and len("".join(pair)) < 7:
                merges.append(pair)
                tokens.append("".join(pair))
        encoder = BacktrackingEncoder(
            {token: n for n, token in enumerate(tokens)}, merges
        )
        for _ in range(20):
            word = "".join(rng.choices(tokens, k=rng.randint(1, 6)))
            assert [tokens[n] for n in encoder.encode(word)] == apply_merges_by_rank(
                word, merges
            )


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_encoding_matches_library_and_round_trips(codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in ids] == [
        encode_with_library(BYTE_LEVEL_FILE, text) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("name", [BYTE_LEVEL_FILE, WORD_LEVEL_FILE])
@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_per_word_library_encoding_matches_full_text_encoding(name, texts):
    texts = [*texts, *EDGE_CASE_TEXTS[:-2]]
    ids = library_encoder(read_tokenizer(name))(pa.array(texts, pa.string()))
    assert [row.tolist() for row in ids] == [
        encode_with_library(name, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids():
    codec = Codec(read_tokenizer(BYTE_LEVEL_FILE), cache_bytes=2000)
    for seed in range(3):
        text = prose(500, seed)
        assert codec.encode(pa.array([text]))[0].tolist() == encode_with_library(
            BYTE_LEVEL_FILE, text
        )


def test_fully_encodes_edge_case_long_and_duplicate_rows_without_shuffle(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(500_000, 1)]),
        (None, "no id"),
        (4, "a"),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "7 AS ids", "'x' AS N_TOKENS", "1 AS `a.b`"
    )
    encoded_df = encode_texts(docs_df)
    assert encoded_df.columns == ["doc_id", "a.b", "n_tokens", "ids"]
    expected = sorted(
        (n is None, n, encode_with_library(BYTE_LEVEL_FILE, text)) for n, text in rows
    )
    assert collect_sorted_rows(encoded_df) == [
        (n, 1, len(ids), ids) for _, n, ids in expected
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert dict(collect_sorted_rows(decode_ids(encoded_df), "doc_id", "text")) == {
        n: t or "" for n, t in rows
    }


def test_decoding_invalid_id_sequences_matches_library(spark):
    id_lists = [[127], [50256, 447], [64, 60000, 65], []]
    df = spark.createDataFrame(
        enumerate([*id_lists, None, [None, -5, 64]]), "n int, ids array<int>"
    )
    expected = [
        tokenizer(BYTE_LEVEL_FILE).decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]
    assert [text for _, text in collect_sorted_rows(decode_ids(df))] == [
        *expected,
        "",
        "a",
    ]


def test_encode_texts_handles_empty_input_and_requires_byte_level_tokenizer(spark):
    assert encode_texts(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(documents(spark, []), WORD_LEVEL_FILE)
