"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Queries and candidates are packed into blocks, and each pair of blocks forms a tile. One matrix
multiplication of int8 codes gives all pairwise distances between a tile's quantised vectors. Each
vector's quantisation error is known, so by the triangle inequality the true and approximate
distances differ by at most the sum of the two errors. Only pairs that could still be in a query's
top k are rescored in double precision and pushed to its heap. The bounds are conservative, so
recall is 1.
"""

import heapq
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, size

from mortise.llm.tasks import Batches, map_batches, map_groups
from mortise.operators.joins import lookup
from mortise.operators.ordering import top_k_per_group
from mortise.sources.scratch import materialize

_CELLS_PER_BATCH = 2**19
_MAX_QUANTIZED_VALUE = 127
# Up to this many dimensions, dot products of int8 codes are exact in float32.
_MAX_FLOAT32_DIMENSIONS = 2**24 // _MAX_QUANTIZED_VALUE**2
# Safety margin, relative to the vector norm, that covers floating-point error in the bounds.
_ARITHMETIC_MARGIN = 1e-6


@dataclass(frozen=True)
class _Block:
    """Vectors with their ids, int8 codes and error bounds (distance from ``codes * scales``)."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> "_Block":
        vectors = vectors.astype(np.float64)
        scales = np.maximum(
            np.abs(vectors).max(axis=1) / _MAX_QUANTIZED_VALUE, np.finfo(float).tiny
        )
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(vectors - codes * scales[:, None], axis=1)
        errors += _ARITHMETIC_MARGIN * np.linalg.norm(vectors, axis=1)
        return cls(ids, vectors, codes, scales, errors)

    def strips(self, n_rows: int) -> list["_Block"]:
        columns = [getattr(self, field.name) for field in fields(self)]
        starts = range(0, len(self.ids), n_rows)
        return [
            _Block(*(column[start : start + n_rows] for column in columns))
            for start in starts
        ]


def _compute_quantized_distances(queries: _Block, candidates: _Block) -> np.ndarray:
    exact_dtype = (
        np.float32 if queries.codes.shape[1] <= _MAX_FLOAT32_DIMENSIONS else np.float64
    )
    left = queries.codes.astype(exact_dtype)
    right = candidates.codes.astype(exact_dtype)
    sq_distances = (left @ right.T) * np.outer(-2 * queries.scales, candidates.scales)
    sq_distances += ((left * left).sum(axis=1) * queries.scales**2)[:, None]
    sq_distances += (right * right).sum(axis=1) * candidates.scales**2
    return np.sqrt(np.maximum(sq_distances, 0, out=sq_distances), out=sq_distances)


def _update_top_k(
    heaps: list[list], queries: _Block, candidates: _Block, k: int, skip_own_id: bool
) -> None:
    """Update each query's top-k heap of ``(-distance, -id)``, whose root is the farthest entry."""
    approx_distances = _compute_quantized_distances(queries, candidates)
    self_mask = (queries.ids[:, None] == candidates.ids) & skip_own_id
    approx_distances[self_mask] = np.inf
    errors = queries.errors[:, None] + candidates.errors
    cutoffs = np.array([-heap[0][0] if len(heap) == k else np.inf for heap in heaps])
    if len(candidates.ids) >= k and np.isinf(cutoffs).any():
        cutoffs = np.minimum(
            cutoffs, np.partition(approx_distances + errors, k - 1, axis=1)[:, k - 1]
        )
    rescore_mask = ~(self_mask | (approx_distances - errors > cutoffs[:, None]))
    for query in np.flatnonzero(rescore_mask.any(axis=1)):
        heap, ids = heaps[query], candidates.ids[rescore_mask[query]]
        differences = candidates.vectors[rescore_mask[query]] - queries.vectors[query]
        distances = np.sqrt((differences * differences).sum(axis=1))
        top_k = np.lexsort((ids, distances))[:k]
        for distance, neighbour_id in zip(
            distances[top_k].tolist(), ids[top_k].tolist()
        ):
            push = heapq.heappush if len(heap) < k else heapq.heappushpop
            push(heap, (-distance, -neighbour_id))


def _search_tile(
    queries: _Block, candidates: _Block, k: int, skip_own_id: bool
) -> Batches:
    candidate_batch_size = max(1024, 4 * k)
    for query_batch in queries.strips(max(1, _CELLS_PER_BATCH // candidate_batch_size)):
        heaps: list[list] = [[] for _ in query_batch.ids]
        for candidate_batch in candidates.strips(candidate_batch_size):
            _update_top_k(heaps, query_batch, candidate_batch, k, skip_own_id)
        entries = [entry for heap in heaps for entry in heap]
        yield pa.record_batch(
            {
                "query_id": np.repeat(query_batch.ids, [len(heap) for heap in heaps]),
                "neighbour_id": pa.array(
                    [-neg_id for _, neg_id in entries], pa.int64()
                ),
                "distance": pa.array(
                    [-neg_distance for neg_distance, _ in entries], pa.float64()
                ),
            }
        )


def _get_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast(f"array<{element_type}>").alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return valid_df.withColumn("length", size("vector"))


def _count_blocks(vectors: DataFrame, block_values: int) -> DataFrame:
    n_blocks = ceil(F.sum("length") / block_values).cast("int")
    return materialize(vectors.groupBy("length").agg(n_blocks.alias("blocks")))


def _pack_into_blocks(vectors: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Hash-partition vectors of each dimension into blocks by id, packing one block per row."""

    def pack(group: pa.Table) -> pa.Table:
        ids = group["id"]
        values = group["vector"].combine_chunks().flatten()
        packed = {
            "ids": [ids.to_numpy().tobytes()],
            "vectors": [values.to_numpy().tobytes()],
        }
        return pa.table(
            {"length": group["length"][:1], "block": group["block"][:1], **packed}
        )

    assigned_df = lookup(vectors.distinct(), block_counts, "length").withColumn(
        "block", expr("int(pmod(xxhash64(id), blocks))")
    )
    schema = "length int, block int, ids binary, vectors binary"
    return map_groups(assigned_df, ["length", "block"], pack, schema)


def _replicate_blocks(
    blocks: DataFrame, other_counts: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Replicate each block once per block of the same dimension on the other side of the join."""
    return blocks.join(other_counts, "length").selectExpr(
        "length",
        f"block AS {side}_block",
        f"explode(sequence(0, blocks - 1)) AS {other_side}_block",
        f"struct(ids, vectors) AS {side}",
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_values: int = 2**19,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``(query_id, rank, neighbour_id, distance)``.

    Distances are Euclidean, computed in double precision on the original vectors. Ranks start at 1
    and ties go to the lower id. ``skip_own_id`` excludes the candidate with the query's own id.
    Each block holds about ``block_values`` elements, and neither side is broadcast or collected.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite element. Only vectors of the same dimension are compared. Duplicate rows count
    once, other columns are ignored, and queries with no candidates produce no rows.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    vector_types = {
        df.select(vector_column).dtypes[0][1] for df in (queries, candidates)
    }
    element_type, dtype = (
        ("float", np.float32)
        if vector_types == {"array<float>"}
        else ("double", np.float64)
    )
    query_df, candidate_df = (
        _get_valid_vectors(df, id_column, vector_column, element_type)
        for df in (queries, candidates)
    )
    query_counts = _count_blocks(query_df, block_values)
    candidate_counts = _count_blocks(candidate_df, block_values)
    tiles = _replicate_blocks(
        _pack_into_blocks(query_df, query_counts),
        candidate_counts,
        "query",
        "candidate",
    ).join(
        _replicate_blocks(
            _pack_into_blocks(candidate_df, candidate_counts),
            query_counts,
            "candidate",
            "query",
        ).hint("merge"),
        ["length", "query_block", "candidate_block"],
    )

    def unpack(block: pa.StructScalar) -> _Block:
        ids = np.frombuffer(block["ids"].as_py(), np.int64)
        vectors = np.frombuffer(block["vectors"].as_py(), dtype).reshape(len(ids), -1)
        return _Block.quantise(ids, vectors)

    def search_tiles(batches: Batches) -> Batches:
        for batch in batches:
            for query, candidate in zip(batch["query"], batch["candidate"]):
                yield from _search_tile(
                    unpack(query), unpack(candidate), k, skip_own_id
                )

    tile_top_k = map_batches(
        tiles, search_tiles, "query_id bigint, neighbour_id bigint, distance double"
    )
    ranked = top_k_per_group(
        tile_top_k, k, ["query_id"], ["distance", "neighbour_id"], "rank"
    )
    return ranked.select("query_id", "rank", "neighbour_id", "distance")
