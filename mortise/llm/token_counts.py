"""Count tokens per document in flat, unindexed token files.

These files contain only token ids, with a separator id after each document. Each file is split into
blocks that are scanned independently, so a file of any size is processed in parallel. A block alone
does not determine where its first document starts or how many documents precede it. Both come from
a prefix scan over one summary row per block: the last separator offset and the separator count.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    format_string,
    lit,
    posexplode,
    raise_error,
    when,
)

from mortise.llm import shard_files
from mortise.llm.ragged import Ragged
from mortise.llm.tasks import Batches, map_batches
from mortise.operators.ordering import running_max, running_sum
from mortise.sources.scratch import materialize


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Return ``(path, length)`` for each matching file in a folder, without reading its contents."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(str(folder))
    )
    return listing.select("path", "length")


def _split_into_blocks(
    token_files: DataFrame, itemsize: int, block_tokens: int, one_stream: bool
) -> DataFrame:
    """Return each block's file offset (``skip``), ``size`` and stream offset (``first``), in tokens."""
    truncation_error = raise_error(
        format_string("%s ends in the middle of a token.", "path")
    )
    n_tokens = when(
        col("length") % itemsize == 0, expr(f"length div {itemsize}")
    ).otherwise(truncation_error)
    stream = lit("") if one_stream else col("path")
    file_sizes = token_files.filter("path IS NOT NULL AND length > 0")
    file_sizes = file_sizes.select(
        "path", n_tokens.alias("total"), stream.alias("stream")
    )
    if one_stream:
        file_offsets = running_sum(
            file_sizes.distinct(), "end", col("total"), [], ["path"]
        )
        file_offsets = file_offsets.withColumn(
            "stream_end", lit(file_offsets.agg(F.max("end")).first()[0] or 0)
        )
    else:
        file_offsets = file_sizes.distinct().selectExpr(
            "*", "total AS end", "total AS stream_end"
        )
    block_offsets = expr(f"explode(sequence(0L, total - 1, {block_tokens:d}L))")
    return file_offsets.withColumn("skip", block_offsets).selectExpr(
        "stream",
        "path",
        "skip",
        f"least({block_tokens:d}L, total - skip) AS size",
        "end - total + skip AS first",
        "bigint(stream_end) AS stream_end",
    )


def _find_document_ends(
    blocks: DataFrame, separator: int, dtype: np.dtype
) -> DataFrame:
    """Add ``ends``, the offsets where documents end in each block (at a separator or end of stream)."""

    def scan_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                size = block["size"] * dtype.itemsize
                offset = block["skip"] * dtype.itemsize
                with shard_files.open_file(block["path"]) as stream:
                    ids = np.frombuffer(
                        stream.read_at(size, offset), dtype, block["size"]
                    )
                ends = np.flatnonzero(ids == separator) + block["first"]
                if (
                    block["first"] + len(ids) == block["stream_end"]
                    and ids[-1] != separator
                ):
                    ends = np.append(ends, block["stream_end"])
                ends_column = Ragged(ends, np.array([0, len(ends)])).to_lists(np.int64)
                yield batch.slice(row_index, 1).append_column("ends", ends_column)

    return map_batches(
        blocks, scan_blocks, f"{blocks.schema.toDDL()}, ends array<bigint>"
    )


def count_tokens(
    token_files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    *,
    one_stream: bool = False,
    block_tokens: int = 4 * 2**20,
) -> DataFrame:
    """Count the tokens of every document in ``token_files``, a ``(path, length)`` DataFrame.

    Returns ``(path, ordinal, start, n_tokens, terminated)``: the file in which a document ends,
    its zero-based index, the offset of its first token, and its length excluding the separator.
    Files are counted independently by default. With ``one_stream`` they are treated as one
    sequence concatenated in path order, and a document may span files.

    Two consecutive separators delimit an empty document. Tokens after the last separator form a
    document with ``terminated`` set to false. Empty files and null entries are skipped, repeated
    files are deduplicated, and other columns are ignored. A file that ends in the middle of a
    token raises an error.
    """
    token_dtype = np.dtype(dtype)
    blocks = materialize(
        _split_into_blocks(token_files, token_dtype.itemsize, block_tokens, one_stream)
    )
    scanned = materialize(
        _find_document_ends(
            shard_files.repartition_work(blocks), separator, token_dtype
        )
    )

    # Key each summary by the next block's start, so blocks join to the aggregates of all earlier ones.
    summaries = scanned.selectExpr(
        "stream",
        "first + size AS first",
        "size(ends) AS n_ends",
        "array_max(ends) AS last_end",
    )
    running_counts = running_sum(
        summaries, "n_ends", col("n_ends"), ["stream"], ["first"]
    )
    prefix_stats = running_max(
        running_counts, "last_end", col("last_end"), ["stream"], ["first"]
    )
    starts_expr = (
        "transform(ends, (_, i) -> if(i = 0, coalesce(last_end, -1), ends[i - 1]) + 1)"
    )
    return (
        scanned.join(prefix_stats, ["stream", "first"], "left")
        .withColumn("starts", expr(starts_expr))
        .select(
            "path", "n_ends", "stream_end", posexplode(arrays_zip("starts", "ends"))
        )
        .selectExpr(
            "path",
            "coalesce(n_ends, 0) + pos AS ordinal",
            "col.starts AS start",
            "col.ends - col.starts AS n_tokens",
            "col.ends < stream_end AS terminated",
        )
    )
