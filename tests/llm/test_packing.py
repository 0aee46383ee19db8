"""Tests for sequence packing, using a sequential best-fit reference and round-trip checks."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from mortise.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_best_fit,
)
from mortise.llm.vocabulary import BYTE_LEVEL_FILE
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, encode_with_library, prose
from tests.support.frames import collect_sorted_rows


def one_by_one(lengths: list[int], capacity: int) -> list[int]:
    """Pack chunks with best-fit decreasing and return the sorted token counts of the sequences."""
    totals: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (total for total in totals if total + length <= capacity), default=0
        )
        if best_fit:
            totals.remove(best_fit)
        totals.append(best_fit + length)
    return sorted(totals)


def check_packed_lengths(placements: list[tuple]) -> list[int]:
    """Assert ``(sequence, offset, length)`` spans are contiguous; return sorted sequence sizes."""
    totals: dict[int, int] = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == totals[sequence]
        totals[sequence] += length
    assert list(totals) == list(range(len(totals)))
    return sorted(totals.values())


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 40),
    st.lists(st.tuples(st.integers(0, 39), st.integers(1, 12)), max_size=20),
)
def test_packing_plan_matches_sequential_best_fit(capacity, groups):
    lengths = [length % capacity + 1 for length, count in groups for _ in range(count)]
    placements = [
        (
            step.first_window + n // step.each,
            step.offset + n % step.each * step.length,
            step.length,
        )
        for step in plan_best_fit(Counter(lengths), capacity)
        for n in range(step.n_pieces)
    ]
    assert check_packed_lengths(placements) == one_by_one(lengths, capacity)


def test_packing_plan_size_is_bounded_for_large_corpus():
    plan = plan_best_fit(
        {length: 10**12 // length + length for length in range(1, 1025)}, 1024
    )
    assert len(plan) < 10_000


@pytest.mark.usefixtures("many_tasks")
def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(3 * n, n) for n in range(40)),
        prose(20_000, "long"),
    ]
    docs_df = documents(spark, texts).withColumns(
        dict.fromkeys(["ids", "length"], lit("other"))
    )
    packed_df = pack_pieces(chunk_documents(docs_df, 48), 48)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(chunk_documents(docs_df.repartition(3), 48), 48)
    )

    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df, 48, pad_id=7).collect():
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), sequence.n_tokens
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (48 - n_tokens)
        )
        for offset, length, doc_id, start in sequence.spans:
            chunks_by_doc[doc_id][start] = ids[offset : offset + length]
    for doc_id, text in enumerate(texts):
        ids = [*encode_with_library(BYTE_LEVEL_FILE, text), 0]
        assert chunks_by_doc[doc_id] == {
            n: ids[n : n + 48] for n in range(0, len(ids), 48)
        }


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    rows = [(1, None), (1, None), (None, ""), (2, "")]
    packed_df = pack_pieces(
        chunk_documents(documents(spark, rows)).withColumn("offset", lit("other"))
    )
    assert collect_sorted_rows(assemble_sequences(packed_df), "n_tokens", "ids") == [
        (4, bytes(16))
    ]


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack_pieces(chunk_documents(documents(spark, [])))
    ).isEmpty()


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame([(5,), (None,), (4,)], "length int"), 4)
