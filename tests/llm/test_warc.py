"""WARC files are well formed, roll over at the size limit, and are byte-identical across runs."""

import gzip
import hashlib
import io
from http.client import parse_headers

import pytest
from pyspark.errors import PythonException

from mortise.llm.shard_files import new_file
from mortise.llm.warc import read_warc, write_warc
from tests.llm.corpus import prose
from tests.support.frames import collect_sorted_rows

SCHEMA = "page_id bigint, url string, html string"
SMALL_SIZE_LIMITS = {"shard_bytes": 20_000, "file_bytes": 4000}


def archives(directory) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(directory.iterdir())
        if path.is_file()
    }


def test_edge_case_pages_round_trip(spark, many_tasks, tmp_path):
    # The last payload imitates a WARC record header.
    long = "é" * 50
    short = "x" * 99
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    payloads = [None, "", long, long, short, short, prose(400_000, 1), fake_header]
    rows = [(n, f"http://a.test/{n}", html) for n, html in enumerate(payloads)]
    rows += [
        (8, None, long),
        (9, "http://a.test/é\r\nX: y", "a"),
        rows[3],
        (None, "", long),
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS shard"
    )
    write_warc(pages_df, str(tmp_path / "a b"))
    records_df = read_warc(spark, str(tmp_path / "a b"))

    expected = []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 2, None) if page_id in (3, 8) else ("response", None, payload)
        )
        expected.append(
            (page_id, *record_fields, len(payload), hashlib.sha256(payload).hexdigest())
        )
    assert collect_sorted_rows(records_df.drop("url", "file")) == expected
    urls = collect_sorted_rows(records_df.filter("page_id >= 8"), "url")
    assert urls == [("about:blank",), ("http://a.test/%C3%A9%0D%0AX:%20y",)]


def test_files_are_sorted_size_limited_and_independent_of_partitioning(spark, tmp_path):
    rows = [(n, f"http://a.test/{n}", prose(100, n if n % 3 else 0)) for n in range(90)]
    manifest = write_warc(
        spark.createDataFrame(rows, SCHEMA), str(tmp_path / "one"), **SMALL_SIZE_LIMITS
    )
    repartitioned_df = spark.createDataFrame(rows[::-1], SCHEMA).repartition(7)
    write_warc(repartitioned_df, str(tmp_path / "two"), **SMALL_SIZE_LIMITS)
    files = archives(tmp_path / "one")
    assert files == archives(tmp_path / "two")
    assert {"pages-000000-0001.warc.gz", "pages-000002-0000.warc.gz"} <= files.keys()

    entries = collect_sorted_rows(manifest)
    next_id = 0
    assert [entry[0] for entry in entries] == list(files)
    for name, n_records, n_bytes, digest, first_id, last_id in entries:
        assert n_bytes == len(files[name]) <= SMALL_SIZE_LIMITS["file_bytes"]
        assert digest == hashlib.sha256(files[name]).hexdigest()
        assert (first_id, last_id) == (next_id, next_id + n_records - 1)
        assert gzip.decompress(files[name]).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        next_id += n_records
    assert next_id == len(rows)


def test_reads_only_committed_files_and_detects_corruption(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    pages_df = spark.createDataFrame([(1, "http://a.test/", "hello")], SCHEMA)
    write_warc(pages_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))

    ((name, content),) = archives(tmp_path).items()
    (tmp_path / "pages-999999-0000.warc.gz").write_bytes(content)
    assert read_warc(spark, str(tmp_path)).count() == 1
    # The payload is corrupted on purpose.
    corrupted = gzip.decompress(content).replace(b"hello", b"jello")
    (tmp_path / name).write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).count()


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    with pytest.raises(InterruptedError), new_file(str(tmp_path), "a") as stream:
        stream.write(b"half")
        raise InterruptedError
    assert archives(tmp_path) == {}
    for _ in range(2):
        with new_file(str(tmp_path), "a") as stream:
            stream.write(b"whole")
    assert archives(tmp_path) == {"a": b"whole"}


def test_empty_input_produces_empty_manifest(spark, tmp_path):
    assert write_warc(spark.createDataFrame([], SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_pages_round_trip_through_standard_library_reader(spark, tmp_path):
    rows = [(n, f"http://a.test/{n}", prose(100, n % 20)) for n in range(50)]
    write_warc(
        spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"), **SMALL_SIZE_LIMITS
    )
    stream = io.BytesIO(gzip.decompress(b"".join(archives(tmp_path / "out").values())))
    payloads, pages = {}, []
    while version := stream.readline():
        headers = parse_headers(stream)
        block = stream.read(int(headers["Content-Length"]))
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
        assert (
            headers["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        payloads[headers["WARC-Record-ID"]] = block.partition(b"\r\n\r\n")[2]
        if headers["WARC-Type"] != "warcinfo":
            payload = payloads[headers["WARC-Refers-To"] or headers["WARC-Record-ID"]]
            pages.append((headers["WARC-Target-URI"], payload.decode()))
    assert pages == [row[1:] for row in rows]
