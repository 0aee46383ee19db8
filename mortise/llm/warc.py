"""Write pages as deterministic WARC 1.1 archives and read them back.

Records are sorted by id into shards, each record is a separate gzip member, and a shard rolls over
to a new file before exceeding the compressed size limit. Headers, record ids and digests are
derived from the rows, never the system clock, so the same pages always produce identical files.
"""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mortise.llm import shard_files
from mortise.llm.marks import join_annotations
from mortise.llm.tasks import SLICE_SIZE, Batches, map_batches
from mortise.operators.joins import lookup
from mortise.sources import files
from mortise.sources.scratch import materialize

MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint, sha256 string, first_id bigint, last_id bigint"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
    "payload_bytes bigint, payload_digest string, file string"
)

DEFAULT_RECORD_DATE = datetime(1970, 1, 1, tzinfo=UTC)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_BYTES = 512
_GZIP_WBITS = 31


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name: value.strip() for name, _, value in pairs}


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    date: str
    file_bytes: int
    level: int

    def __call__(self, shard: int, batches: Batches) -> list[dict]:
        pages = (page for batch in batches for page in batch.to_struct_array())
        members = (self._page_member(**page.as_py()) for page in pages)
        entries = []
        page_id, member = next(members)
        for part in count():
            filename = f"pages-{shard:06d}-{part:04d}.warc.gz"
            warcinfo = self._info_member(filename)
            digest = hashlib.sha256(warcinfo)
            size = len(warcinfo)
            ids = []
            with shard_files.new_file(self.folder, filename) as stream:
                stream.write(warcinfo)
                while member and (not ids or size + len(member) <= self.file_bytes):
                    size += stream.write(member)
                    digest.update(member)
                    ids.append(page_id)
                    page_id, member = next(members, (None, None))
            entry = {
                "file": filename,
                "n_records": len(ids),
                "first_id": ids[0],
                "last_id": ids[-1],
            }
            entries.append(entry | {"n_bytes": size, "sha256": digest.hexdigest()})
            if not member:
                return entries

    def _member(
        self, warc_type: str, name: str, fields: dict[str, object], block: bytes
    ) -> bytes:
        header = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": _make_record_id(name),
            "WARC-Date": self.date,
            **fields,
            "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
            "Content-Length": len(block),
        }
        record = _encode_header("WARC/1.1", header) + block + _BLANK_LINE
        return zlib.compress(record, self.level, _GZIP_WBITS)

    def _info_member(self, filename: str) -> bytes:
        fields = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
        block = b"software: mortise\r\nformat: WARC File Format 1.1\r\n"
        return self._member("warcinfo", filename, fields, block)

    def _page_member(
        self,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        size: int,
        digest: str,
        refers_to: int | None,
        **_: object,
    ) -> tuple[int | None, bytes]:
        fields = {
            "WARC-Target-URI": quote(url or _PLACEHOLDER_URL, safe=punctuation),
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if refers_to is not None:
            fields["WARC-Profile"] = _REVISIT_PROFILE
            fields["WARC-Refers-To"] = _make_record_id(f"{refers_to}/{digest}")
            fields["WARC-Refers-To-Page-ID"] = refers_to
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": size,
        }
        block = _encode_header("HTTP/1.1 200 OK", http_headers) + payload
        warc_type = "response" if refers_to is None else "revisit"
        return page_id, self._member(warc_type, f"{page_id}/{digest}", fields, block)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    captured_at: datetime = DEFAULT_RECORD_DATE,
    min_revisit_bytes: int = 100,
    shard_bytes: int = 64 * 2**20,
    file_bytes: int = 16 * 2**20,
    compression_level: int = 4,
    origin: str | None = None,
) -> DataFrame:
    """Write one WARC record per row to a new ``folder`` and return the committed manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response record, and the others become revisit records that refer to it and store no payload.
    Each shard holds about ``shard_bytes`` of uncompressed records. Each file is at most
    ``file_bytes`` after compression, unless a single record is larger.

    A null payload is written as empty, and a null or empty URL as ``about:blank``. Characters not
    allowed in a URL, such as line breaks, are percent-encoded. Pages with a null id sort first and
    are excluded from deduplication. Duplicate rows produce duplicate records. Other columns are
    ignored, and empty input produces an empty manifest.

    Given an ``origin`` that identifies the input, such as a fingerprint of its files, a second
    call with the same arguments resumes an interrupted write.
    """
    spark = pages.sparkSession
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    columns = id_column, url_column, payload_column
    size_options = min_revisit_bytes, shard_bytes, file_bytes, compression_level
    folder = shard_files.create_output_folder(
        spark, folder, origin, columns, date, size_options
    )
    if shard_files.is_complete(spark, folder):
        return shard_files.read_manifest(spark, folder, MANIFEST_SCHEMA)
    payload = coalesce(col(payload_column).cast("binary"), lit(b""))
    pages = pages.select(
        col(id_column).cast("bigint").alias("page_id"),
        col(url_column).alias("url"),
        payload.alias("payload"),
        octet_length(payload).cast("bigint").alias("size"),
        sha2(payload, 256).alias("digest"),
    )
    digests_df = materialize(pages.select("page_id", "size", "digest"))
    originals_df = materialize(
        digests_df.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where("original < last")
        .drop("last")
    )
    is_revisit = col("page_id") > col("original")
    bounds = shard_files.compute_shard_bounds(
        lookup(digests_df, originals_df, "digest", "left"),
        "page_id",
        when(is_revisit, 0).otherwise(col("size")) + _HEADER_BYTES,
        shard_bytes,
    )
    records_df = join_annotations(pages, originals_df, "digest", "left").select(
        "page_id",
        "url",
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        "size",
        "digest",
        when(is_revisit, col("original")).alias("refers_to"),
    )
    writer = _ShardWriter(folder, date, file_bytes, compression_level)
    sort_columns = ["page_id", "digest", "url"]
    entries = shard_files.write_sorted_shards(
        records_df, folder, sort_columns, bounds, writer, MANIFEST_SCHEMA
    )
    return shard_files.commit_manifest(entries, folder)


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a record, but found {version[:40]!r}."
            )
        fields = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields["Content-Length"]))
        digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
        if stream.read(4) != _BLANK_LINE or digest != fields["WARC-Block-Digest"]:
            raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged.")
        yield fields, block


def _parse_page_record(fields: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload if fields["WARC-Type"] == "response" else None,
        "payload_bytes": int(_fields(http_headers.split(b"\r\n"))["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
    }


def _read_archive(folder: str, filename: str, n_expected: int) -> Iterator[list[dict]]:
    pages, buffered_bytes, n_read = [], 0, 0
    with shard_files.open_file(f"{folder}/{filename}") as raw, gzip.open(raw) as stream:
        for fields, block in _iter_records(stream):
            if fields["WARC-Type"] != "warcinfo":
                pages.append(_parse_page_record(fields, block) | {"file": filename})
                buffered_bytes, n_read = buffered_bytes + len(block), n_read + 1
            if buffered_bytes >= SLICE_SIZE:
                yield pages
                pages, buffered_bytes = [], 0
    if n_read != n_expected:
        raise ValueError(
            f"{filename} has {n_read} records, but its manifest lists {n_expected}."
        )
    yield pages


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records of a folder written by :func:`write_warc`, as ``RECORD_SCHEMA``.

    Revisit records have a null payload but keep the original's length and digest. Reading fails if
    a record does not match its digest or a file's record count differs from the manifest.
    """
    folder = files.qualify_path(spark, str(folder))
    manifest_df = shard_files.read_manifest(spark, folder, MANIFEST_SCHEMA)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_archives(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for pages in _read_archive(folder, entry["file"], entry["n_records"]):
                yield pa.RecordBatch.from_pylist(pages, schema)

    return map_batches(
        shard_files.repartition_work(manifest_df), read_archives, RECORD_SCHEMA
    )
