"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from mortise.llm.jaccard import (
    drop_near_duplicates,
    join,
    similar_pairs,
    similarity_groups,
)
from mortise.llm.jaccard.segments import SizeBands
from mortise.llm.ragged import Ragged, lengths_to_offsets
from mortise.sources import scratch
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words
from tests.support.frames import assert_same_rows, collect_sorted_rows, collect_tuples


def shingles(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def all_links(sets: list[frozenset], threshold: float) -> list[tuple]:
    pairs = combinations([n for n, shingle_set in enumerate(sets) if shingle_set], 2)
    scores = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(score))
        for a, b, score in scores
        if score >= Fraction(str(threshold))
    ]


def brute_force_clusters(texts: list, width: int, threshold: float) -> list[tuple]:
    sets, labels = [shingles(text, width) for text in texts], list(range(len(texts)))
    for a, b, _ in all_links(sets, threshold):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return [
        (n, len(sets[n]), label, labels.count(label)) for n, label in enumerate(labels)
    ]


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Return groups of edited copies, a chain of overlapping texts, and texts with boilerplate."""
    rng = random.Random(seed)

    def apply_random_edits(original: list[str], n_edits: int) -> list[str]:
        edited = list(original)
        for _ in range(n_edits):
            index = rng.randrange(len(edited) + 1)
            inserted = words(rng.randint(0, 1), rng.random())
            edited[index : index + rng.randint(0, 1)] = inserted
        return edited

    texts = []
    for size, count in [(3, 8), (9, 30), (25, 30), (60, 150), (120, 60), (400, 10)]:
        base = words(size, (seed, size))
        texts += [
            apply_random_edits(base, rng.randint(0, 2 + size // 12))
            for _ in range(count)
        ]
    chain = words(300, (seed, "chain"))
    boilerplate = words(50, (seed, "passage"))
    texts += [chain[start : start + 70] for start in range(0, 200, 4)]
    texts += [chain[:end] for end in range(1, 70)]
    texts += [boilerplate + words(rng.randint(1, 30), (seed, n)) for n in range(80)]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "17/20", "1"])
def test_similar_sets_share_guaranteed_minimum_number_of_segments(threshold):
    bands = SizeBands(Fraction(threshold))
    rng = np.random.default_rng(1)
    for n_common in [*range(1, 150), 1000, 5000]:
        n_different = int(n_common / bands.threshold) - n_common
        universe = rng.integers(0, 2**64, n_common + n_different, np.uint64)
        for n_small_only in {0, n_different // 3, n_different // 2}:
            pair = np.sort(universe[: n_common + n_small_only]), np.sort(
                universe[n_small_only:]
            )
            small, large = (
                Ragged(values, lengths_to_offsets([len(values)])) for values in pair
            )
            indexed = set(bands.cut(small, own=True).signatures())
            segments = {
                own_band: bands.cut(large, own_band) for own_band in (True, False)
            }
            n_equal = {
                own_band: len(indexed & set(s.signatures()))
                for own_band, s in segments.items()
            }
            own_band = n_equal[True] > 0
            assert n_equal[own_band] >= bands.least_equal(small.lengths, own=True)[0]
            assert n_equal[own_band] >= bands.least_equal(large.lengths, own_band)[0]


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (1, 0.9), (2, 0.6)])
def test_finds_all_similar_pairs_of_distinct_sets(spark, width, threshold):
    texts = make_near_duplicate_texts(width)
    sets = [shingles(text, width) for text in texts]
    class_ids = [sets.index(s) if s else n for n, s in enumerate(sets)]
    docs_df = documents(spark, texts)
    membership_df, pairs_df = similar_pairs(
        docs_df, width, threshold, block_shingles=5000
    )
    assert collect_sorted_rows(membership_df) == list(enumerate(class_ids))
    distinct_sets = [
        s if class_ids[n] == n else frozenset() for n, s in enumerate(sets)
    ]
    assert_same_rows(collect_tuples(pairs_df), all_links(distinct_sets, threshold))


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(5, 0.8, 300), (2, 0.85, 2**18)]
)
def test_groups_match_brute_force_regardless_of_block_size(
    spark, many_tasks, width, threshold, block
):
    texts = make_near_duplicate_texts(width)
    groups_df = similarity_groups(
        documents(spark, texts), width, threshold, block_shingles=block
    )
    assert collect_sorted_rows(groups_df) == brute_force_clusters(
        texts, width, threshold
    )


def test_templated_texts_probe_only_candidate_blocks(spark, monkeypatch):
    def fill_template(template: str, n: int, n_unique: int) -> str:
        return " ".join(
            [prose(180, template), *(f"{template}{n}.{k}" for k in range(n_unique))]
        )

    texts = [fill_template(template, n, 20) for template in "ab" for n in range(600)]
    original_plan_visits = join.plan_visits
    visit_counts = []

    def spy_plan_visits(*args):
        visit_counts.append((visits_df := original_plan_visits(*args)).count())
        return visits_df

    monkeypatch.setattr(join, "plan_visits", spy_plan_visits)
    docs_df = documents(spark, [*texts, (2**62, fill_template("b", 0, 2))])
    groups_df = similarity_groups(docs_df, 4, 0.85, block_shingles=5000)
    assert collect_sorted_rows(groups_df, "component_id") == [
        (min(n, 600),) for n in range(1201)
    ]
    assert sum(visit_counts) < 700


def test_threshold_is_inclusive_and_intermediate_output_is_cleaned_up(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    sizes = [("a", 17), ("a", 20), ("b", 84), ("b", 99)]
    texts = [" ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in sizes]
    groups_df = similarity_groups(documents(spark, texts), 1, 0.85)
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1


def test_deduplication_keeps_one_doc_id_per_group_with_edge_case_rows(spark):
    long_text = prose(150_000, 1)
    partial_copy = prose(150_000, 1)[:500_000] + prose(60_000, 2)
    retained_rows = [
        (1, long_text),
        (2, partial_copy),
        (3, "A b"),
        (3, "A b"),
        (6, None),
        (7, ""),
        (None, "a b"),
    ]
    docs_df = documents(spark, [*retained_rows, (4, "a\tB"), (5, long_text + " more")])
    result_df = drop_near_duplicates(
        docs_df.selectExpr("0 AS id", "*", "1 AS component_id")
    )
    assert collect_sorted_rows(result_df) == [(0, *row, 1) for row in retained_rows]


def test_empty_input_returns_no_groups(spark):
    assert similarity_groups(documents(spark, [])).isEmpty()
