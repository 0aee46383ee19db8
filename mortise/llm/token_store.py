"""Store a tokenized corpus in compressed files that support random access to individual tokens.

Files are range-partitioned by document id. Each has the following layout, all little-endian:

* a header: ``MDAC0001``, then the counts of levels, documents and documents with a null id;
* the width and chunk count of each level;
* the :mod:`mortise.llm.addressable` levels, encoding the token ids of all its documents in order;
* the document ids, followed by the document end offsets.
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length

from mortise.llm import addressable, shard_files
from mortise.llm.ragged import Ragged, lengths_to_offsets
from mortise.llm.tasks import Batches, map_batches, slice_batches
from mortise.llm.vocabulary import WORD_LEVEL_FILE, library_encoder, read_tokenizer
from mortise.operators.joins import lookup
from mortise.operators.ordering import running_sum
from mortise.sources import files
from mortise.sources.scratch import materialize

_ENTRY_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
MANIFEST_SCHEMA = f"{_ENTRY_SCHEMA}, start bigint"

_MAGIC = b"MDAC0001"
_HEADER_STRUCT = struct.Struct("<8sQQQ")
_LEVEL_STRUCT = struct.Struct("<QQ")
_BYTES_PER_DOCUMENT = 16
_TEXT_BYTES_PER_BATCH = 5 * 2**20
_POSITIONS_PER_PAGE = 2**22


class TokenFile:
    """Reader for an open token file. Reads the header up front and tokens on demand."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        magic, n_levels, self._n_documents, self._n_unnamed = _HEADER_STRUCT.unpack(
            stream.read_at(_HEADER_STRUCT.size, 0)
        )
        if magic != _MAGIC:
            raise ValueError("This is not a token file.")
        shapes = _LEVEL_STRUCT.iter_unpack(
            stream.read_at(n_levels * _LEVEL_STRUCT.size, _HEADER_STRUCT.size)
        )
        self._levels = [
            addressable.Level(*shape, n == n_levels)
            for n, shape in enumerate(shapes, 1)
        ]
        self._body = _HEADER_STRUCT.size + n_levels * _LEVEL_STRUCT.size

    def _read(self, size: int, offset: int) -> bytes:
        content = self._stream.read_at(size, self._body + offset)
        if len(content) < size:
            raise ValueError("The token file is cut short.")
        return content

    def token_at(self, position: int) -> int:
        """Return the token id at ``position`` within this file, in constant time."""
        return addressable.decode_one(self._levels, self._read, position)

    def documents(self) -> tuple[pa.Array, Ragged]:
        """Return the ids and tokens of all documents in the file."""
        count = self._n_documents
        offset = sum(level.n_bytes for level in self._levels)
        index = np.frombuffer(self._read(count * _BYTES_PER_DOCUMENT, offset), "<i8")
        doc_ids = pa.array(index[:count], mask=np.arange(count) < self._n_unnamed)
        tokens = addressable.decode_all(self._levels, self._read)
        return doc_ids, Ragged(tokens, np.concatenate([[0], index[count:]]))


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    definition: str
    end_id: int

    def __call__(self, shard: int, batches: Batches) -> list[dict]:
        doc_ids, tokens = self._encode(batches)
        levels, body = addressable.encode(tokens.values)
        parts = [
            _HEADER_STRUCT.pack(_MAGIC, len(levels), len(doc_ids), doc_ids.null_count),
            *(_LEVEL_STRUCT.pack(level.width, level.count) for level in levels),
            body,
            doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
            tokens.offsets[1:].astype("<i8").tobytes(),
        ]
        file_name = f"tokens-{shard:08d}.dac"
        with shard_files.new_file(self.folder, file_name) as stream:
            n_bytes = sum(map(stream.write, parts))
        counts = {
            "n_documents": len(doc_ids),
            "n_tokens": len(tokens.values),
            "n_bytes": n_bytes,
        }
        return [{"file": file_name, **counts}]

    def _encode(self, batches: Batches) -> tuple[pa.Array, Ragged]:
        encode = library_encoder(self.definition)
        dtype = np.promote_types(encode.dtype, np.min_scalar_type(self.end_id))
        doc_ids, tokens, lengths = [], [], []
        for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            ids = encode(batch["text"])
            doc_ids += batch["doc_id"].to_pylist()
            tokens.append(
                np.insert(ids.values.astype(dtype), ids.offsets[1:], self.end_id)
            )
            lengths.append(ids.lengths + 1)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        return pa.array(doc_ids, pa.int64()), Ragged(np.concatenate(tokens), offsets)


def write_token_store(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str = WORD_LEVEL_FILE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 32 * 2**20,
    origin: str | None = None,
) -> DataFrame:
    """Tokenize full texts, write them to a new ``folder`` in ascending id order, and return the manifest.

    ``end_id`` is appended to every document, so a null or empty text produces only that token. Each
    file holds about ``shard_bytes`` of input text. Null ids sort first, ties are broken by text,
    and duplicate rows are preserved. Other columns are ignored, and empty input produces an empty
    manifest.

    If ``origin`` identifies the input, for example with a fingerprint of its files, the write is
    resumable: a rerun with the same arguments tokenizes only the unfinished shards.
    """
    if not 0 <= end_id < 2**32:
        raise ValueError("The end id must fit 32 bits without a sign.")
    spark = docs.sparkSession
    tokenizer_definition = read_tokenizer(tokenizer_file)
    settings = tokenizer_definition, end_id, id_column, text_column, shard_bytes
    folder = shard_files.create_output_folder(spark, folder, origin, *settings)
    if shard_files.is_complete(spark, folder):
        return shard_files.read_manifest(spark, folder, MANIFEST_SCHEMA)
    docs = docs.select(col(id_column).cast("bigint"), text_column).toDF(
        "doc_id", "text"
    )
    doc_bytes = (
        coalesce(octet_length("text"), lit(0)).cast("bigint") + _BYTES_PER_DOCUMENT
    )
    bounds = shard_files.compute_shard_bounds(docs, "doc_id", doc_bytes, shard_bytes)
    writer = _ShardWriter(folder, tokenizer_definition, end_id)
    order_by = ["doc_id", "text"]
    entries = materialize(
        shard_files.write_sorted_shards(
            docs, folder, order_by, bounds, writer, _ENTRY_SCHEMA
        )
    )
    end_offsets = running_sum(entries, "end", col("n_tokens"), [], ["file"])
    manifest = end_offsets.select(*entries.columns, expr("end - n_tokens AS start"))
    return shard_files.commit_manifest(manifest, folder)


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for every document in a token store.

    ``start`` is the document's global token offset. ``ids`` is a binary column of little-endian
    uint32 token ids, including the end-of-document token.
    """
    folder = files.qualify_path(spark, str(folder))
    manifest = shard_files.read_manifest(spark, folder, MANIFEST_SCHEMA)

    def read_shards(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with shard_files.open_file(f"{folder}/{entry['file']}") as stream:
                doc_ids, tokens = TokenFile(stream).documents()
            columns = {
                "doc_id": doc_ids,
                "start": tokens.offsets[:-1] + entry["start"],
                "n_tokens": tokens.lengths,
                "ids": Ragged(tokens.values.astype("<u4"), tokens.offsets).to_binary(),
            }
            yield from slice_batches([pa.record_batch(columns)], "ids")

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(shard_files.repartition_work(manifest), read_shards, schema)


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Return ``(position, token)`` for each row of the single-column ``positions`` DataFrame.

    Each lookup reads less than 2 kB per level. Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    folder = files.qualify_path(spark, str(folder))
    page_size = _POSITIONS_PER_PAGE
    page_index = expr(
        f"explode(sequence(start div {page_size}, (start + n_tokens) div {page_size}))"
    )
    pages = shard_files.read_manifest(spark, folder, MANIFEST_SCHEMA).withColumn(
        "page", page_index
    )
    requested_positions = positions.toDF("position").selectExpr(
        "bigint(position) AS position", f"position div {page_size} AS page"
    )
    file_positions = (
        lookup(requested_positions, pages, "page")
        .where("position >= start AND position < start + n_tokens")
        .selectExpr("position", "file", "position - start AS place")
        .sortWithinPartitions("position")
    )

    def fetch_tokens(batches: Batches) -> Batches:
        for batch in batches:
            for file_name, group in batch.to_pandas().groupby("file"):
                with shard_files.open_file(f"{folder}/{file_name}") as stream:
                    tokens = list(
                        map(TokenFile(stream).token_at, group["place"].tolist())
                    )
                yield pa.record_batch(
                    {"position": group["position"].to_numpy(), "token": tokens}
                )

    return map_batches(file_positions, fetch_tokens, "position bigint, token bigint")
