"""Prefilter that counts the segments or shingles each document shares with other documents.

This is the only stage that shuffles data for every document, so signatures are packed to reduce
shuffle size. Each row holds a task's signatures for one bucket, at 30 bits each in addition to the
bucket bits, with document ids encoded as narrow integer offsets. A hash collision can only cause a
false positive: a document that could have been pruned stays in the join.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortise.llm.jaccard.segments import SizeBands
from mortise.llm.jaccard.shingles import build_shingle_sets
from mortise.llm.ragged import Ragged, mix64, lengths_to_offsets
from mortise.llm.tasks import Batches, map_batches, map_groups, slice_batches

# A segment is considered common if it occurs in more than this many documents.
MAX_RARE = 16

_ENTRY_BATCH_SIZE = 2**19
# The two lowest bits of a packed signature are flags.
_OWN, _COMMON = 1, 2
_PACKED_SCHEMA = "bucket bigint, first_id bigint, signatures binary, id_offsets binary"
_COUNT_COLUMNS = ("shared_own", "shared_lower", "common_own", "common_lower")

# Parallel arrays: signatures, document ids, and whether each is from the document's own band.
_Entries = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _batch_entries(entries: _Entries) -> _Entries:
    buffer = []
    for entry in entries:
        buffer.append(entry)
        if sum(len(signatures) for signatures, _, _ in buffer) >= _ENTRY_BATCH_SIZE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
    if any(len(signatures) for signatures, _, _ in buffer):
        yield tuple(map(np.concatenate, zip(*buffer)))


def _pack_entries(
    signatures: np.ndarray, ids: np.ndarray, own: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    # Salt signatures that are already common in this batch to avoid bucket skew. All their entries
    # are flagged as common, and one stays unsalted so the original bucket still sees the flag.
    _, first_indices, inverse, counts = np.unique_all(signatures)
    common = counts[inverse] > MAX_RARE
    salt_mask = common.copy()
    salt_mask[first_indices] = False
    signatures[salt_mask] += mix64(ids[salt_mask])

    bucket = ((signatures >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket_ids, sizes = np.unique(bucket, return_counts=True)
    flagged = signatures.astype(np.uint32) << 2 | (
        _OWN * own + _COMMON * common
    ).astype(np.uint32)
    offsets = (ids - ids.min()).view(np.uint64)
    offsets = offsets.astype(np.min_scalar_type(offsets.max()))
    packed = (
        Ragged(values[order], lengths_to_offsets(sizes)).to_binary()
        for values in (flagged, offsets)
    )
    columns = [bucket_ids, np.full(len(bucket_ids), ids.min()), *packed]
    return pa.record_batch(columns, ["bucket", "first_id", "signatures", "id_offsets"])


def _count_bucket_signatures(bucket: pa.Table) -> pa.Table:
    flagged = Ragged.from_binary(bucket["signatures"].combine_chunks(), np.uint32)
    offsets = Ragged.from_binary(bucket["id_offsets"].combine_chunks())
    ids = np.repeat(bucket["first_id"], flagged.lengths)
    widths = offsets.lengths // flagged.lengths
    for width in np.unique(widths):
        id_offsets = offsets.take(np.flatnonzero(widths == width)).values.view(
            f"u{width}"
        )
        ids[np.repeat(widths == width, flagged.lengths)] += id_offsets.astype(np.int64)

    codes = pa.array(flagged.values >> 2).dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(codes, np.where(flagged.values & _COMMON, MAX_RARE + 1, 1))[
        codes
    ]
    own = flagged.values & _OWN > 0
    shared = doc_freqs > 1
    common = doc_freqs > MAX_RARE
    flags = (own, ~own, common & own, common & ~own)
    matches = pa.table([ids, *flags], ["id", *_COUNT_COLUMNS]).filter(shared)
    sums = matches.group_by("id", use_threads=False).aggregate(
        [(name, "sum") for name in _COUNT_COLUMNS]
    )
    counts = {name: sums[f"{name}_sum"].cast(pa.int64()) for name in _COUNT_COLUMNS}
    return pa.table({"id": sums["id"], **counts})


def _count_signatures(
    df: DataFrame, extract_entries: Callable[[Batches], _Entries], n_entries: int
) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(ceil(n_entries / _ENTRY_BATCH_SIZE), 4 * parallelism)

    def pack(batches: Batches) -> Batches:
        return (
            _pack_entries(*chunk, n_buckets)
            for chunk in _batch_entries(extract_entries(batches))
        )

    schema = "id bigint, " + ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    partial_counts = map_groups(
        map_batches(df, pack, _PACKED_SCHEMA),
        ["bucket"],
        _count_bucket_signatures,
        schema,
    )
    return partial_counts.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def count_segments(
    docs: DataFrame, width: int, bands: SizeBands, n_segments: int
) -> DataFrame:
    """Count the shared and common segments of each ``(id, text)`` row in its own and lower band.

    ``n_segments`` is the total across all rows and determines the bucket count. Documents with no
    shared segments are omitted.
    """

    def extract_entries(batches: Batches) -> _Entries:
        for batch in slice_batches(batches, "text"):
            sets = build_shingle_sets(batch["text"], width)
            ids = batch["id"].to_numpy()
            for own in (True, False):
                segmented = bands.cut(sets, own)
                doc_ids = np.repeat(ids[segmented.rows], segmented.sums.lengths)
                yield segmented.signatures(), doc_ids, np.full(len(doc_ids), own)

    return _count_signatures(docs, extract_entries, n_segments)


def count_shared_shingles(sets: DataFrame, n_shingles: int) -> DataFrame:
    """Return ``(id, n_shared)`` for ``(id, shingles)`` rows, an upper bound on pairwise overlap."""

    def extract_entries(batches: Batches) -> _Entries:
        for batch in slice_batches(batches, "shingles"):
            shingles = Ragged.from_binary(batch["shingles"], np.uint64)
            doc_ids = np.repeat(batch["id"].to_numpy(), shingles.lengths)
            yield shingles.values, doc_ids, np.ones(len(doc_ids), bool)

    return _count_signatures(sets, extract_entries, n_shingles).selectExpr(
        "id", "shared_own AS n_shared"
    )
