"""Documents are located in flat token files regardless of block and file boundaries."""

import random

import numpy as np
import pytest
from mortise.llm.token_counts import count_tokens, list_token_files
from tests.support.frames import collect_sorted_rows

# The separator's byte pattern also occurs, unaligned, across two adjacent non-separator ids.
SEPARATOR = 0x0101
OTHER_TOKEN_IDS = [0x0100, 0x0001, 7]

COLUMNS = ("ordinal", "start", "n_tokens", "terminated")


def one_by_one(ids: list[int]) -> list[tuple]:
    docs, start = [], 0
    for position, token in enumerate(ids):
        if token == SEPARATOR:
            docs.append((len(docs), start, position - start, True))
            start = position + 1
    return docs + [(len(docs), start, len(ids) - start, False)] * (start < len(ids))


def write_files(directory, dtype: str) -> list[list[int]]:
    rng = random.Random(2)
    ids_per_file = [
        rng.choices([SEPARATOR, *OTHER_TOKEN_IDS], k=150),
        [],
        [SEPARATOR] * 16,
        rng.choices(OTHER_TOKEN_IDS, k=64),
        [*rng.choices(OTHER_TOKEN_IDS, k=95), SEPARATOR, 7],
    ]
    for file_index, ids in enumerate(ids_per_file):
        np.array(ids, dtype).tofile(directory / f"part {file_index}+%.bin")
    return ids_per_file


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 8), ("<u4", 1), (">u2", 1000)]
)
def test_per_file_counts_are_independent_of_block_size(
    spark, many_tasks, tmp_path, dtype, block_tokens
):
    ids_per_file = write_files(tmp_path, dtype)
    files_df = list_token_files(spark, str(tmp_path))
    files_df = files_df.union(files_df).union(spark.sql("SELECT NULL, NULL"))
    counts = count_tokens(
        files_df.selectExpr("*", "1 AS start"),
        SEPARATOR,
        dtype,
        block_tokens=block_tokens,
    )
    actual = [row[1:] for row in collect_sorted_rows(counts, "path", *COLUMNS)]
    assert actual == [row for ids in ids_per_file for row in one_by_one(ids)]


def test_documents_span_files_in_single_stream_mode(spark, many_tasks, tmp_path):
    ids_per_file = write_files(tmp_path, "<u2")
    files_df = list_token_files(spark, str(tmp_path))
    counts = count_tokens(files_df, SEPARATOR, one_stream=True, block_tokens=8)
    assert collect_sorted_rows(counts, *COLUMNS) == one_by_one(
        [token for ids in ids_per_file for token in ids]
    )


def test_empty_directory_returns_no_documents_and_truncated_token_raises(
    spark, tmp_path
):
    assert count_tokens(
        list_token_files(spark, str(tmp_path)), 0, one_stream=True
    ).isEmpty()
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends in the middle of a token"):
        count_tokens(list_token_files(spark, str(tmp_path)), 0)
