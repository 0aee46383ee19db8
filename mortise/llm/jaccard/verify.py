"""Verify candidates by exact Jaccard similarity without materializing candidate pairs.

Indexed sets are partitioned into blocks of bounded size. A probe set *visits* every block that has
an entry in one of the posting lists it probes. A *tile* pairs a block with a bounded shard of its
probe sets. Within a tile, candidates are read from the posting lists and their shingles are
intersected with those of the probe set.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    struct,
)

from mortise.llm.marks import join_annotations
from mortise.llm.ragged import Ragged, ranges
from mortise.llm.tasks import map_groups
from mortise.operators.joins import lookup, union_all
from mortise.sources.scratch import materialize

Count = TypeVar("Count", Column, np.ndarray)

_TILE_ASSIGNMENT_COLUMNS = ("id", "block", "share")
_LINK_COLUMNS = ("a", "b", "n_common", "n_either")
_BLOCKS_PER_ROW = 256
_PROBE_SETS_PER_INDEXED_SET = 4


def max_candidate_size(size: Count, n_shared: Count, threshold: Fraction) -> Count:
    """Return a set's ``reach``: the maximum size of a match, given an overlap of ``n_shared``."""
    numer, denom = threshold.as_integer_ratio()
    return n_shared * (denom + numer) / numer - size


def plan_visits(probes: DataFrame, lists: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join probes to posting lists and return the distinct ``(id, weight, block)`` visits.

    Both inputs need ``size`` and ``reach`` columns. A block is pruned if all of the list's sets in
    it are too large to match the probe set, or the probe set is too large to match any of them.
    Documents that share a template but each have too much unique text to match produce no visits.
    """
    block_bounds = lists.groupBy(*on, "block").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    packed = block_bounds.groupBy(
        *on, expr(f"block div {_BLOCKS_PER_ROW} AS range")
    ).agg(
        F.min("size").alias("smallest"),
        collect_list(struct("block", "size", "reach")).alias("stops"),
    )
    eligible_blocks = (
        "filter(stops, stop -> stop.size <= reach AND size <= stop.reach).block"
    )
    return (
        lookup(probes, packed, on)
        .filter("smallest <= reach")
        .groupBy("id", "weight", "range")
        .agg(
            array_distinct(flatten(collect_set(expr(eligible_blocks)))).alias("blocks")
        )
        .select("id", "weight", explode("blocks").alias("block"))
    )


def _iter_candidates(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe set's row index with a mask of the indexed sets that match its keys."""
    postings, probes = (
        Ragged.from_lists(tile[c].combine_chunks()) for c in ("keys", "probes")
    )
    order = np.argsort(postings.values)
    keys = postings.values[order]
    indexed_rows = postings.owners[order]
    for probe_row in np.flatnonzero(probes.lengths):
        starts, ends = (
            np.searchsorted(keys, probes[probe_row], side) for side in ("left", "right")
        )
        is_candidate = np.zeros(len(tile), bool)
        is_candidate[indexed_rows[ranges(starts, ends - starts)]] = True
        is_candidate[probe_row] = False
        yield probe_row, is_candidate


def _iter_verified_links(
    tile: pa.Table, threshold: Fraction, spanning: bool
) -> Iterator[tuple[int, ...]]:
    numer, denom = threshold.as_integer_ratio()
    hashes = Ragged.from_binary(tile["shingles"].combine_chunks(), np.uint64)
    encoded = pa.array(hashes.values).dictionary_encode()
    sets = Ragged(encoded.indices.to_numpy(), hashes.offsets)
    ids, sizes = tile["id"].to_numpy(), sets.lengths
    in_probe = np.zeros(len(encoded.dictionary), bool)
    component = np.arange(len(tile))
    is_shared = Ragged(
        (np.bincount(sets.values) > 1)[sets.values].astype(np.int32), sets.offsets
    )
    max_sizes = max_candidate_size(
        sizes, is_shared.reduce(np.add).astype(np.int64), threshold
    )

    for probe_row, is_candidate in _iter_candidates(tile):
        size = sizes[probe_row]
        is_candidate &= (sizes <= max_sizes[probe_row]) & (size <= max_sizes)
        is_candidate &= (
            np.minimum(sizes, size) * denom >= np.maximum(sizes, size) * numer
        )
        pending = np.flatnonzero(is_candidate)
        batch_size = 8
        in_probe[sets[probe_row]] = True
        # Verify in growing batches: after one link to a component, its other sets can be skipped.
        while len(pending := pending[component[pending] != component[probe_row]]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            batch_sets = sets.take(batch)
            overlaps = np.add.reduceat(
                in_probe[batch_sets.values], batch_sets.offsets[:-1], dtype=np.int64
            )
            union_sizes = size + sizes[batch] - overlaps
            for i in np.flatnonzero(overlaps * denom >= union_sizes * numer):
                match_row = batch[i]
                if component[match_row] != component[probe_row]:
                    yield *sorted((ids[probe_row], ids[match_row])), overlaps[
                        i
                    ], union_sizes[i]
                    if spanning:
                        component[component == component[match_row]] = component[
                            probe_row
                        ]
        in_probe[sets[probe_row]] = False


def _assign_tiles(
    visits: DataFrame, postings: DataFrame, block_weight: int
) -> DataFrame:
    """Return the ``(id, block, share)`` tile assignments for each set.

    The ``visits`` flag marks probe sets and the ``resides`` flag marks indexed sets.
    """
    shard_counts = visits.groupBy("block").agg(
        ceil(F.sum("weight") / (_PROBE_SETS_PER_INDEXED_SET * block_weight)).alias(
            "shares"
        )
    )
    probe_side = lookup(visits, shard_counts, "block").selectExpr(
        "id", "block", "pmod(xxhash64(id), shares) AS share", "true AS visits"
    )
    index_side = postings.select("id", "block").distinct().join(shard_counts, "block")
    index_side = index_side.selectExpr(
        "id", "block", "explode(sequence(0, shares - 1)) AS share", "false AS visits"
    )
    return (
        probe_side.unionByName(index_side)
        .groupBy(*_TILE_ASSIGNMENT_COLUMNS)
        .agg(expr("bool_or(visits) AS visits"), expr("bool_or(NOT visits) AS resides"))
    )


def verify_candidates(
    sets: DataFrame,
    postings: DataFrame,
    probes: DataFrame,
    visits: DataFrame,
    threshold: Fraction,
    block_weight: int,
    spanning: bool,
) -> DataFrame:
    """Return the verified links for ``visits`` as ``(a, b, n_common, n_either)`` with ``a < b``.

    Shingles are shuffled directly to their tiles, and only for sets that probe a block or appear in
    ``postings``. If ``spanning`` is true, each tile skips pairs it has already connected.
    """
    assignments = materialize(
        _assign_tiles(materialize(visits), postings, block_weight)
    )
    keys = postings.groupBy("id").agg(collect_list("key").alias("keys"))
    tile_keys = (
        assignments.join(keys, "id", "left")
        .join(probes, "id", "left")
        .selectExpr(
            *_TILE_ASSIGNMENT_COLUMNS,
            "if(resides, keys, NULL) AS keys",
            "if(visits, probes, NULL) AS probes",
        )
    )
    tile_sets = join_annotations(
        sets, assignments.select(*_TILE_ASSIGNMENT_COLUMNS), "id"
    )

    def verify_tile(rows: pa.Table) -> pa.Table:
        is_key_row = rows["shingles"].is_null().to_numpy()
        rows = rows.take(np.lexsort((rows["id"], is_key_row)))
        set_rows = rows[: len(rows) // 2]
        key_rows = rows[len(rows) // 2 :]
        tile = key_rows.drop("shingles").append_column("shingles", set_rows["shingles"])
        links = np.array(
            list(_iter_verified_links(tile, threshold, spanning)), np.int64
        )
        return pa.table(
            dict(zip(_LINK_COLUMNS, links.reshape(-1, len(_LINK_COLUMNS)).T))
        )

    schema = ", ".join(f"{name} bigint" for name in _LINK_COLUMNS)
    return map_groups(
        union_all([tile_sets, tile_keys]), ["block", "share"], verify_tile, schema
    )
