"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split, into full-window chunks and a remainder.
Each window is a bin: chunks are assigned, longest first, to the open window with the smallest
sufficient capacity, which is found with a segment tree over the remaining capacities.

Chunks of equal length are interchangeable, as are windows with equal remaining capacity. The
algorithm therefore runs on the length histogram and updates whole ranges of windows at once. The
plan size scales with the window size rather than the corpus size, yet the result matches a single
best-fit pass over all chunks. Spark numbers the chunks and looks up their placements in the plan.
"""

import struct
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from mortise.llm.ragged import Ragged, lengths_to_offsets, ranges
from mortise.llm.tasks import Batches, map_batches, slice_batches
from mortise.llm.vocabulary import BYTE_LEVEL_FILE, library_encoder, read_tokenizer
from mortise.operators.joins import lookup
from mortise.operators.keys import assign_ids
from mortise.sources.scratch import materialize

DEFAULT_WINDOW_TOKENS = 1024

_TOKEN_ID_DTYPE = np.dtype("<u4")
# The encoder handles each distinct word of a slice once, so larger slices are cheaper.
_SLICE_BYTES = 2**22


class OpenWindows:
    """Ranges of consecutive windows, indexed by remaining capacity in a segment tree.

    Each node records whether any window has a capacity in the node's interval, so finding the best
    fit takes logarithmic time.
    """

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._occupied[node] = bool(self._runs[capacity])
        while node := node // 2:
            self._occupied[node] = (
                self._occupied[2 * node] or self._occupied[2 * node + 1]
            )

    def put(self, capacity: int, window_ids: range) -> None:
        """Add windows with the given remaining ``capacity``. Full windows are ignored."""
        if capacity and window_ids:
            self._runs[capacity].append(window_ids)
            self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit ``(capacity, window_ids)`` for ``length``, or None if nothing fits."""
        node = self._leaves + length
        while not self._occupied[node]:
            while node % 2:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._occupied[2 * node])
        capacity = node - self._leaves
        window_ids = self._runs[capacity].pop()
        self._refresh(capacity)
        return capacity, window_ids


class Placement(NamedTuple):
    """Consecutive equal-length chunks assigned to consecutive windows, ``each`` per window."""

    length: int
    first_piece: int
    n_pieces: int
    each: int
    first_window: int
    offset: int


def plan_best_fit(length_counts: Mapping[int, int], window: int) -> list[Placement]:
    """Build a packing plan from a length histogram, numbering chunks from 0, longest first.

    A window that receives a chunk stays the best fit for that length, so it takes as many as fit.
    Each length opens at most one range and splits at most two, so it adds at most three ranges.
    """
    open_windows = OpenWindows(window)
    plan = []
    n_windows = 0
    n_chunks = 0
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            best_fit = open_windows.take_tightest(length)
            if best_fit is None:
                n_new_windows = -(-remaining // (window // length))
                best_fit = window, range(n_windows, n_windows + n_new_windows)
                n_windows += n_new_windows
            capacity, window_ids = best_fit
            per_window = min(capacity // length, remaining)
            used = window_ids[: remaining // per_window]
            unused = window_ids[remaining // per_window :]
            open_windows.put(capacity, unused)
            open_windows.put(capacity - per_window * length, used)
            n_placed = per_window * len(used)
            plan.append(
                Placement(
                    length,
                    n_chunks,
                    n_placed,
                    per_window,
                    used.start,
                    window - capacity,
                )
            )
            n_chunks = n_chunks + n_placed
            remaining = remaining - n_placed
    return plan


def chunk_documents(
    docs_df: DataFrame,
    window: int = DEFAULT_WINDOW_TOKENS,
    end_id: int = 0,
    tokenizer_file: str = BYTE_LEVEL_FILE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split the ids into full windows and a remainder.

    Returns one ``(doc_id, start, length, doc_tokens, ids)`` row per chunk, with the ids stored as
    little-endian unsigned 32-bit integers. Null text is treated as empty and yields only the end
    id. Every row is encoded in full, even if its id is null or duplicated. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token.")
    tokenizer_definition = read_tokenizer(tokenizer_file)
    texts_df = docs_df.select(id_column, text_column).toDF("doc_id", "text")
    chunk_fields = StructType.fromDDL(
        "start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    schema = StructType([texts_df.schema["doc_id"], *chunk_fields])

    def chunk_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            encoded = library_encoder(tokenizer_definition)(batch["text"])
            ids = np.insert(
                encoded.values.astype(_TOKEN_ID_DTYPE), encoded.offsets[1:], end_id
            )
            chunk_counts = encoded.lengths // window + 1
            rows = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = window * ranges(0 * chunk_counts, chunk_counts)
            doc_tokens = encoded.lengths[rows] + 1
            lengths = np.minimum(doc_tokens - starts, window)
            chunks = Ragged(ids, lengths_to_offsets(lengths)).to_binary()
            columns = [batch["doc_id"].take(rows), starts, lengths, doc_tokens, chunks]
            yield pa.record_batch(columns, schema.names)

    return map_batches(texts_df, chunk_batches, schema)


def pack_pieces(chunks_df: DataFrame, window: int = DEFAULT_WINDOW_TOKENS) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk.

    Sequences are numbered from 0, and their chunks are contiguous. Chunks of equal length are
    ordered by a hash of their columns, so the result does not depend on input order or
    partitioning. Duplicate rows are placed separately. Existing ``sequence_id`` and ``offset``
    columns are replaced, and all others pass through. Raises ``ValueError`` unless every
    ``length`` is between 1 and ``window``.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")
    staged_df = materialize(
        chunks_df.select(col("length").cast("bigint"), F.struct("*").alias("piece"))
    )
    valid_length = when(col("length").between(1, window), col("length"))
    counts = dict(staged_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {window}."
        )

    placements = np.array(plan_best_fit(counts, window), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan_df = chunks_df.sparkSession.createDataFrame(
        pa.table(list(placements.T), Placement._fields)
    )
    numbered_df = assign_ids(
        staged_df, -1, [desc("length"), xxhash64("piece")], "number"
    )
    return (
        lookup(numbered_df, plan_df, "length")
        .withColumn("place", expr("number - first_piece"))
        .filter("place >= 0 AND place < n_pieces")
        .selectExpr(
            "piece.*",
            "first_window + place div each AS sequence_id",
            "offset + place % each * length AS offset",
        )
    )


def assemble_sequences(
    packed_df: DataFrame, window: int = DEFAULT_WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed :func:`chunk_documents` rows into ``(sequence_id, n_tokens, ids, spans)``.

    Sequences are padded to the window size, except for power-of-two lengths, which can be batched
    as is. ``spans`` lists ``(offset, length, doc_id, start)`` for building attention masks.
    """
    span = F.struct("offset", "length", "doc_id", "start")
    padded_length = f"IF(bit_count(n_tokens) = 1, n_tokens, {window:d})"
    padding = f"X'{struct.pack('<I', pad_id).hex()}'"
    return (
        packed_df.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(F.struct(span.alias("span"), "ids"))).alias(
                "pieces"
            ),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "rpad(aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)), "
            f"{_TOKEN_ID_DTYPE.itemsize} * {padded_length}, {padding}) AS ids",
            "pieces.span AS spans",
        )
    )
