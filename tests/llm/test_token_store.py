"""The token store round-trips every id, by sequential read or random access."""

import struct
import zlib

import numpy as np
import pytest

from mortise.llm import addressable
from mortise.llm.token_store import read_token_store, read_tokens_at, write_token_store
from mortise.llm.vocabulary import WORD_LEVEL_FILE
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, encode_with_library, prose
from tests.support.frames import collect_sorted_rows

SKEWED_TOKEN_IDS = np.minimum(np.random.default_rng(1).zipf(1.3, 3000), 2**32 - 1)


def stored(rows: list[tuple], end_id: int) -> list[tuple]:
    expected, start = [], 0
    for doc_id, text in rows:
        ids = [*encode_with_library(WORD_LEVEL_FILE, text), end_id]
        expected.append((doc_id, start, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    return expected


@pytest.mark.parametrize(
    "values", [[], [0], [2**32 - 1] * 513, range(1024), SKEWED_TOKEN_IDS]
)
def test_random_access_needs_at_most_one_small_read_per_level(values):
    values = np.array(values, np.uint32)
    levels, body = addressable.encode(values)
    read_sizes = []

    def read(size: int, offset: int) -> bytes:
        read_sizes.append(size)
        return body[offset : offset + size]

    assert addressable.decode_all(levels, read).tolist() == values.tolist()
    for position, value in enumerate(values):
        read_sizes.clear()
        assert addressable.decode_one(levels, read, position) == value
        assert len(read_sizes) <= len(levels) and max(read_sizes) <= 2048
    with pytest.raises(IndexError):
        addressable.decode_one(levels, read, len(values))


def test_skewed_values_encode_compactly_across_multiple_levels():
    levels, body = addressable.encode(SKEWED_TOKEN_IDS.astype(np.uint32))
    assert len(levels) > 2 and 8 * len(body) < 12 * len(SKEWED_TOKEN_IDS)


def test_edge_case_documents_are_stored_in_order_across_shards(
    spark, many_tasks, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, prose(400_000, 0), *(prose(100, n) for n in range(30))]
    rows = [(None, "no id"), (-5, "a"), (-5, "a"), (-5, "b"), *enumerate(texts)]
    docs = documents(spark, rows[::-1]).selectExpr("*", "1 AS shard", "2 AS start")
    manifest = write_token_store(docs, str(tmp_path), 70_000, shard_bytes=4000)
    assert manifest.count() > 5

    expected = stored(rows, 70_000)
    actual = collect_sorted_rows(read_token_store(spark, str(tmp_path)))
    assert sorted(actual, key=lambda row: row[1]) == expected

    tokens = np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    valid_positions = sorted(
        [*(row[1] for row in expected), *range(0, len(tokens), 997), len(tokens) - 1]
    )
    positions_df = spark.createDataFrame(
        [(n,) for n in [*valid_positions, None, -1, len(tokens)]], "n int"
    )
    assert collect_sorted_rows(read_tokens_at(positions_df, str(tmp_path))) == [
        (n, tokens[n]) for n in valid_positions
    ]


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert write_token_store(documents(spark, []), str(tmp_path), 1).isEmpty()
    assert read_token_store(spark, str(tmp_path)).isEmpty()
