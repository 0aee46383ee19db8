"""Mine hard negatives: rows with a different label that score almost as high as a positive.

Vectors are quantized to integers and scored by their exact inner product. Anchors and candidates
are partitioned into blocks. Each pair of blocks forms a tile, which is multiplied with Strassen's
algorithm, and its top scores are collected in bounded heaps. The global top k are always among the
per-tile top k, so Spark merges the tiles by keeping the top k per heap key.

There are two passes over the tiles. The first uses one heap per anchor to find its positives. The
second uses one heap per positive, restricted to the score *window* in which a negative is hard but
unlikely to be a false negative.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, desc, expr, lit, struct

from mortise.llm.ragged import lengths_to_offsets, ranges
from mortise.llm.strassen import strassen_multiply
from mortise.llm.tasks import Batches, map_batches
from mortise.operators.ordering import top_k_per_group
from mortise.sources.scratch import (
    keeping_only_its_result,
    materialize,
    materialize_all,
)

BLOCK_VALUES = 2**19

_INT64_LIMITS = np.iinfo(np.int64)
_ANCHOR_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 2048
# Per-row overhead in addition to the vector, measured in vector components.
_VALUES_PER_ROW = 8
_MATCH_SCHEMA = "anchor_id bigint, window bigint, id bigint, score bigint"


@dataclass(frozen=True)
class _Block:
    """A block of rows: their ids, dictionary-encoded labels and quantized vectors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def pair(cls, sides: list[pa.StructArray], scale: int) -> list["_Block"]:
        """Unpack both sides of a tile, zero-padding all vectors to the same length."""
        fields = {
            name: [side.field(name) for side in sides]
            for name in ("id", "label", "vector")
        }
        labels = (
            pa.concat_arrays(fields["label"]).dictionary_encode().indices.to_numpy()
        )
        lengths = [
            pc.list_value_length(vectors).to_numpy() for vectors in fields["vector"]
        ]
        value_mask = (
            np.arange(max(map(np.max, lengths))) < np.concatenate(lengths)[:, None]
        )
        values = np.concatenate(
            [vectors.flatten() for vectors in fields["vector"]], dtype=np.float64
        )
        matrix = np.zeros(value_mask.shape, np.int64)
        matrix[value_mask] = np.floor(scale * values)
        columns = np.concatenate(fields["id"]), labels, matrix
        return list(
            map(cls, *(np.split(column, [len(sides[0])]) for column in columns))
        )


def _split_into_chunks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray | bool]:
    """Return all pairwise inner products and a mask of those guaranteed to fit in int64."""
    scores = strassen_multiply(left, right.T)
    bound = (
        left.shape[1]
        * int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
    )
    if bound <= _INT64_LIMITS.max:
        return scores, True
    return (
        scores,
        np.abs(left).astype(float) @ np.abs(right).T < 0.999 * _INT64_LIMITS.max,
    )


def _update_top_k(
    heap: list[tuple[int, int]], scores: np.ndarray, ids: np.ndarray, k: int
) -> None:
    """Keep the top ``k`` in a min-heap of ``(score, ~id)``, with the lowest-ranked at the root."""
    top_indices = np.lexsort((ids, ~scores))[:k]
    for entry in zip(scores[top_indices].tolist(), (~ids[top_indices]).tolist()):
        (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)


def _iter_sub_tiles(
    anchors: _Block, candidates: _Block, same_label: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of anchor indices, each with the candidate indices to score against."""
    groups = [(np.arange(len(anchors.ids)), np.arange(len(candidates.ids)))]
    if same_label:
        groups = (
            [np.flatnonzero(side.labels == label) for side in (anchors, candidates)]
            for label in np.intersect1d(anchors.labels, candidates.labels)
        )
    for rows, columns in groups:
        yield from (
            (chunk, columns) for chunk in _split_into_chunks(rows, _ANCHOR_BATCH_SIZE)
        )


def _search_tile(
    sides: list[pa.StructArray], scale: int, k: int, same_label: bool
) -> Batches:
    anchors, candidates = _Block.pair(sides, scale)
    window_counts = pc.list_value_length(sides[0].field("windows")).to_numpy()
    window_ids, lows, highs = (
        field.to_numpy() for field in sides[0].field("windows").flatten().flatten()
    )
    for rows, all_columns in _iter_sub_tiles(anchors, candidates, same_label):
        windows = ranges(lengths_to_offsets(window_counts)[rows], window_counts[rows])
        anchor_indices = np.repeat(np.arange(len(rows)), window_counts[rows])
        heaps, min_scores = [[] for _ in windows], lows[windows]
        for columns in _split_into_chunks(all_columns, _CANDIDATE_BATCH_SIZE):
            ids = candidates.ids[columns]
            scores, fits_int64 = _compute_inner_products(
                anchors.vectors[rows], candidates.vectors[columns]
            )
            labels_match = anchors.labels[rows, None] == candidates.labels[columns]
            eligible = (
                fits_int64
                & (labels_match == same_label)
                & (anchors.ids[rows, None] != ids)
            )
            scores = scores[anchor_indices]
            in_range = (
                eligible[anchor_indices]
                & (scores >= min_scores[:, None])
                & (scores <= highs[windows, None])
            )
            for window in np.flatnonzero(in_range.any(axis=1)):
                _update_top_k(
                    heaps[window],
                    scores[window, in_range[window]],
                    ids[in_range[window]],
                    k,
                )
                if len(heaps[window]) == k:
                    min_scores[window] = heaps[window][0][0]
        heap_sizes = list(map(len, heaps))
        top_entries = np.array(
            [entry for heap in heaps for entry in heap], np.int64
        ).reshape(-1, 2)
        yield pa.record_batch(
            {
                "anchor_id": np.repeat(anchors.ids[rows[anchor_indices]], heap_sizes),
                "window": np.repeat(window_ids[windows], heap_sizes),
                "id": ~top_entries[:, 1],
                "score": top_entries[:, 0],
            }
        )


def _partition_into_blocks(df: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Hash-partition rows into blocks by id. Return ``(block, members)`` and the block count."""
    total_values = df.agg(F.sum(F.size("vector") + _VALUES_PER_ROW)).first()[0] or 1
    n_blocks = ceil(total_values / block_values)
    grouped = df.groupBy(expr(f"int(pmod(xxhash64(id), {n_blocks})) AS block"))
    return grouped.agg(collect_list(struct(*df.columns)).alias("members")), n_blocks


def _rank_top_k_per_window(
    anchors: DataFrame,
    candidates: DataFrame,
    k: int,
    same_label: bool,
    scale: int,
    block_values: int,
) -> DataFrame:
    """Rank the top ``k`` candidates in each ``(id, low, high)`` of an anchor's ``windows``."""
    (left, n_left), (right, n_right) = (
        _partition_into_blocks(df, block_values) for df in (anchors, candidates)
    )
    left = left.selectExpr(
        "block AS i", f"explode(sequence(0, {n_right - 1})) AS j", "members"
    )
    right = right.selectExpr(
        f"explode(sequence(0, {n_left - 1})) AS i", "block AS j", "members"
    )
    tiles = left.join(right.hint("merge"), ["i", "j"]).toDF(
        "i", "j", "anchors", "candidates"
    )

    def search_tiles(batches: Batches) -> Batches:
        for batch in batches:
            for tile in zip(batch["anchors"], batch["candidates"]):
                yield from _search_tile(
                    [side.values for side in tile], scale, k, same_label
                )

    matches = map_batches(tiles, search_tiles, _MATCH_SCHEMA)
    return top_k_per_group(
        matches, k, ["anchor_id", "window"], [desc("score"), "id"], "rank"
    )


def _get_valid_rows(df: DataFrame, scale: int) -> DataFrame:
    df = df.toDF("id", "label", "vector").selectExpr(
        "bigint(id)", "string(label)", "vector"
    )
    in_range = (
        f"x IS NOT NULL AND abs({scale:d} * double(x)) < {float(_INT64_LIMITS.max)}"
    )
    valid_rows = df.dropna().filter(f"forall(vector, x -> {in_range})")
    return top_k_per_group(valid_rows, 1, ["id"], ["label", "vector"]).drop("position")


def _score_fraction_sql(fraction: float, rounding: str) -> str:
    """Return SQL for a fraction of ``score``, rounded ``up`` or ``down`` in exact arithmetic."""
    numerator, denominator = (
        Fraction(fraction).limit_denominator(10**6).as_integer_ratio()
    )
    product = f"(CAST(score AS decimal(20)) * {numerator} + {denominator - 1 if rounding == 'up' else 0})"
    return f"({product} - pmod({product}, {denominator})) div {denominator}"


@keeping_only_its_result
def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[float, float] = (0.3, 0.9),
    *,
    scale: int = 256,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Each component ``x`` is quantized to ``floor(scale * x)``. An anchor's positives are the
    top-scoring candidates with the same label, excluding itself. A positive's negatives are the
    top-scoring candidates with a different label within ``window``, an inclusive range given as
    fractions of the positive's score. A positive scoring below zero has no negatives. Ranks start
    at 1, and ties go to the lower id. A block holds about ``block_values`` values, and neither side
    is broadcast or collected.

    Rows are excluded if their id, label or vector is null, or if a component is null, non-finite or
    overflows int64. Pairs whose score could overflow int64 are also excluded. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the first by label and vector. Other columns
    are ignored, and an anchor without positives or negatives produces no rows.
    """
    if min(n_positives, n_negatives, scale) < 1 or not 0 <= window[0] < window[1] <= 1:
        raise ValueError(
            "Counts and scale must be positive, and the window lie within 0 and 1."
        )
    sides = (
        df.select(id_column, label_column, vector_column)
        for df in (anchors, candidates)
    )
    anchors, candidates = materialize_all(*(_get_valid_rows(df, scale) for df in sides))

    unbounded_window = array(
        struct(
            *(lit(n).cast("bigint") for n in (0, _INT64_LIMITS.min, _INT64_LIMITS.max))
        )
    )
    queries = anchors.withColumn("windows", unbounded_window)
    positives = _rank_top_k_per_window(
        queries, candidates, n_positives, True, scale, block_values
    )
    positives = materialize(positives.select("anchor_id", "id", "score"))

    bounds = _score_fraction_sql(window[0], "up"), _score_fraction_sql(
        window[1], "down"
    )
    windows = positives.groupBy("anchor_id").agg(
        expr(f"collect_list((id, {', '.join(bounds)}))")
    )
    queries = anchors.join(windows.toDF("id", "windows"), "id")
    negatives = _rank_top_k_per_window(
        queries, candidates, n_negatives, False, scale, block_values
    )
    return negatives.join(
        positives.toDF("anchor_id", "window", "positive_score"), ["anchor_id", "window"]
    ).selectExpr(
        "anchor_id",
        "window AS positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
