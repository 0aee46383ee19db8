"""Tests for hard-negative mining against a pure-Python reference that scores all pairs."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from mortise.llm.hard_negatives import mine_hard_negatives
from mortise.llm.strassen import strassen_multiply
from tests.support.frames import collect_sorted_rows

SCHEMA = "vec_id bigint, label int, embedding array<double>"


def reference_triplets(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    valid_rows = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector) and None not in vector
        if all(map(math.isfinite, vector))
    }
    triplets = []
    for anchor, (label, vector) in valid_rows.items():
        if anchor % anchor_stride:
            continue
        scores = {
            n: sum(map(int.__mul__, vector, other))
            for n, (_, other) in valid_rows.items()
        }
        ranked = sorted(valid_rows.keys() - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if valid_rows[n][0] == label][:5]:
            pos_score = scores[positive]
            candidates = [
                n for n in ranked if 30 * pos_score <= 100 * scores[n] <= 90 * pos_score
            ]
            for rank, n in enumerate(
                [n for n in candidates if valid_rows[n][0] != label][:10], 1
            ):
                triplets.append((anchor, positive, rank, n, pos_score, scores[n]))
    return sorted(triplets)


def random_rows(count: int, dim: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (n, rng.randrange(3), [rng.gauss(0, 0.2) for _ in range(dim)])
        for n in range(count)
    ]


def mine_triplets(
    spark, rows: list[tuple], anchor_stride: int, **options
) -> list[tuple]:
    df = spark.createDataFrame(rows, SCHEMA)
    df = df.withColumns(
        dict.fromkeys(["id", "vector", "score", "windows"], lit("other"))
    )
    anchors_df = df.filter(col("vec_id") % anchor_stride == 0)
    return collect_sorted_rows(mine_hard_negatives(anchors_df, df, **options))


@settings(max_examples=40, deadline=None)
@given(
    st.tuples(*[st.integers(0, 19)] * 3), st.integers(1, 4), st.sampled_from([9, 2**62])
)
def test_strassen_matches_numpy_matmul(shape, leaf_size, bound):
    rng = np.random.default_rng(shape)
    left, right = (rng.integers(-bound, bound, dims) for dims in (shape[:2], shape[1:]))
    assert np.array_equal(strassen_multiply(left, right, leaf_size), left @ right)


@pytest.mark.usefixtures("many_tasks")
def test_merged_tile_results_match_reference(spark):
    rows = random_rows(400, 35)
    rows += [(400 + n, n % 3, rows[n % 2][2]) for n in range(200)]
    expected = reference_triplets(rows, 4)
    assert len(expected) > 5000
    assert mine_triplets(spark, rows, 4, block_values=4000) == expected


def test_edge_case_rows_match_reference(spark):
    rows = random_rows(60, 4)
    vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [math.nan] * 4,
        [math.inf] * 4,
        [0.5],
        [0.1] * 9,
    ]
    rows += [(100 + n, n % 3, vector) for n, vector in enumerate(vectors * 3)]
    rows += [
        *rows[:9],
        (None, 1, [0.2] * 4),
        (200, None, [0.2] * 4),
        (-2, 1, [1e12, 0.0, 1.0]),
    ]
    assert mine_triplets(spark, rows, 2) == reference_triplets(rows, 2)


def test_score_range_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 91, 3: 90, 4: 30, 5: 29}
    rows = [
        (0, 0, [1 / 256]),
        *((n, min(n - 1, 1), [s / 256]) for n, s in scores.items()),
    ]
    assert mine_triplets(spark, rows, 100) == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 4, 100, 30),
    ]


def test_excludes_scores_that_overflow_int64(spark):
    rows = [(0, 0, [1e9]), (1, 0, [1e9]), (2, 0, [1.0]), (3, 1, [0.5]), (4, 1, [1e30])]
    assert [row[:4] for row in mine_triplets(spark, rows, 100)] == [(0, 2, 1, 3)]


def test_empty_input_returns_no_triplets(spark):
    assert mine_triplets(spark, [], 1) == []
