"""Tests that k-NN search over quantised tiles exactly matches double-precision brute force."""

import math

import numpy as np
import pytest

from mortise.llm.neighbours import nearest_neighbours
from tests.support.frames import assert_same_rows, collect_sorted_rows, collect_tuples

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(
    vectors: np.ndarray, query_stride: int, k: int
) -> list[tuple]:
    neighbours, rows = [], vectors.tolist()
    for query in range(0, len(rows), query_stride):
        distances = (
            (math.dist(rows[query], row), n) for n, row in enumerate(rows) if n != query
        )
        neighbours += [
            (query, rank, n, d) for rank, (d, n) in enumerate(sorted(distances)[:k], 1)
        ]
    return neighbours


def make_edge_case_vectors() -> np.ndarray:
    """Return mixed-magnitude vectors: some indistinguishable at 8 bits, a third identical."""
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(1000, 12)) * 10.0 ** rng.integers(-2, 3, (1000, 1))
    clustered = rng.normal(size=12) + rng.normal(size=(600, 12)) * 1e-4
    identical = np.tile(rng.normal(size=12), (800, 1))
    return rng.permutation(np.concatenate([scattered, clustered, identical])).astype(
        np.float32
    )


@pytest.mark.parametrize("block_values", [300, 2**19])
def test_neighbours_match_brute_force_regardless_of_block_size(
    spark, many_tasks, block_values
):
    vectors = make_edge_case_vectors()
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    result_df = nearest_neighbours(
        df.filter("vec_id % 50 = 0"), df, 10, block_values=block_values
    )
    assert_same_rows(collect_tuples(result_df), brute_force_neighbours(vectors, 50, 10))


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (9, [1.0, 0.0]),
        (8, [1.0, 2.0]),
        (8, [1.0, 2.0]),
        (7, [1.0, -2.0]),
        (6, [1.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])], SCHEMA
    )
    df = df.selectExpr("*", "0 AS id", "0 AS rank", "0 AS block")
    result_df = nearest_neighbours(df.filter("vec_id NOT IN (7, 8)"), df)
    assert collect_sorted_rows(result_df) == [(9, 1, 7, 2.0), (9, 2, 8, 2.0)]
    self_match_df = nearest_neighbours(df.filter("vec_id = 6"), df, skip_own_id=False)
    assert collect_sorted_rows(self_match_df) == [(6, 1, 6, 0.0)]


def test_empty_queries_or_corpus_return_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    assert nearest_neighbours(df, df.limit(0)).isEmpty()
    assert nearest_neighbours(df.limit(0), df).isEmpty()
