"""Index segments and their one-deletion neighbours, and select each set's lowest-cost probes.

A set can probe each segment in up to two *steps*. The first finds sets with an identical segment,
and the second finds sets whose segment has one shingle more or fewer. A set missed by every step
differs in at least as many shingles as there were steps. One step more than the maximum allowed
difference is therefore sufficient, and the most expensive surplus steps are skipped. A step's cost
is the total length of the posting lists it reads.

Second steps, and the neighbours they require, apply only to *crowded* sets: those with too many
frequent segments to skip them all. If either set of a similar pair is not crowded, the two share a
rare segment, so a crowded set also runs the first step on all of its rare segments.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, desc, expr, flatten, row_number

from mortise.llm.jaccard.screen import MAX_RARE
from mortise.llm.jaccard.segments import SizeBands
from mortise.llm.ragged import Ragged
from mortise.llm.tasks import Batches, map_batches, slice_batches
from mortise.operators.joins import lookup

# Each entry is shuffled as three integers. ``place`` bit-packs three flags, the segment index and
# the number of steps that the entry's set may skip.
_FLAGS = ("deleted", "own", "crowded")
_SPARE_SHIFT = 33
_PACKED_FIELD_EXPRS = {
    **{name: f"bit_get(place, {bit}) = 1" for bit, name in enumerate(_FLAGS)},
    "segment": f"shiftright(place % {2**_SPARE_SHIFT}, {len(_FLAGS)})",
    "spare": f"shiftright(place, {_SPARE_SHIFT})",
}


def _unpack_entries(entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {name: expr(sql) for name, sql in _PACKED_FIELD_EXPRS.items()}
    )


def _entries(batch: pa.RecordBatch, bands: SizeBands, own_band: bool) -> pa.RecordBatch:
    sets = Ragged.from_binary(batch["shingles"], np.uint64)
    crowded = batch["crowded"].to_numpy(zero_copy_only=False)
    n_skippable = (
        bands.least_equal(sets.lengths, own_band)
        - 1
        + crowded * bands.n_segments(sets.lengths, own_band)
    )
    segmented = bands.cut(sets, own_band)
    deletion_indices = np.flatnonzero(
        np.repeat(crowded[segmented.rows], segmented.shingles.lengths)
    )
    n_segments = len(segmented.sums.values)
    segments = np.concatenate(
        [np.arange(n_segments), segmented.segment_of_shingle[deletion_indices]]
    )
    set_indices = segmented.sums.owners[segments]
    rows = segmented.rows[set_indices]
    signatures = np.concatenate(
        [segmented.signatures(), segmented.deletion_signatures(deletion_indices)]
    )
    packed = n_skippable[rows] << _SPARE_SHIFT | (
        segments - segmented.sums.offsets[set_indices]
    ) << len(_FLAGS)
    for bit, flag in enumerate(
        [np.arange(len(rows)) >= n_segments, own_band, crowded[rows]]
    ):
        packed |= flag * 2**bit
    columns = [batch["id"].take(rows), packed, signatures.view(np.int64)]
    return pa.record_batch(columns, ["id", "place", "signature"])


def find_shared_entries(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Return the entries of ``sets`` with a shared signature, plus both posting list lengths."""

    def generate_entries(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "shingles"):
            yield from (_entries(batch, bands, own_band) for own_band in (True, False))

    entries = map_batches(
        sets, generate_entries, "id bigint, place bigint, signature bigint"
    )
    posting_counts = (
        _unpack_entries(entries)
        .groupBy("signature")
        .agg(
            expr("count_if(own AND NOT deleted) AS n_whole"),
            expr("count_if(own AND deleted) AS n_deleted"),
            expr("count(*) > 1 AND bool_or(own) AND NOT bool_and(deleted) AS met"),
        )
    )
    return lookup(entries, posting_counts.filter("met").drop("met"), "signature")


def build_postings(entries: DataFrame) -> DataFrame:
    """Return the index as ``(key, id)``. A neighbour's key is the bitwise NOT of its signature."""
    key_sql = "if(deleted, ~signature, signature) AS key"
    return _unpack_entries(entries).filter("own").selectExpr(key_sql, "id")


def allocate_probes(entries: DataFrame) -> DataFrame:
    """Return ``(id, probes)``: the keys of the posting lists that each set must read."""
    segments = (
        _unpack_entries(entries.repartition("id"))
        .groupBy("id", "crowded", "own", "spare", "segment")
        .agg(
            expr("sum(if(deleted, 0, n_whole - int(own))) AS first_cost"),
            expr("sum(if(deleted, n_whole, n_deleted)) AS second_cost"),
            expr(
                "max(if(NOT deleted AND n_whole > int(own), signature, NULL)) AS first_key"
            ),
            expr(
                "collect_list(CASE WHEN deleted AND n_whole > 0 THEN signature "
                "WHEN NOT deleted AND n_deleted > 0 THEN ~signature END) AS second_keys"
            ),
        )
    )
    # The second step requires the first, so if it costs less, assign both their mean cost.
    mean_cost_sql = "(first_cost + second_cost) / 2"
    steps_sql = (
        f"stack(2, 1, least(first_cost, {mean_cost_sql}), array_compact(array(first_key)), "
        f"2, greatest(second_cost, {mean_cost_sql}), second_keys) AS (step, price, keys)"
    )
    steps = segments.selectExpr("*", steps_sql).filter("step = 1 OR crowded")
    cost_window = Window.partitionBy("id", "own").orderBy(
        desc("price"), "segment", desc("step")
    )
    return (
        steps.withColumn("rank", row_number().over(cost_window))
        .filter(f"rank > spare OR (crowded AND step = 1 AND first_cost < {MAX_RARE})")
        .filter("size(keys) > 0")
        .groupBy("id")
        .agg(flatten(collect_list("keys")).alias("probes"))
    )
