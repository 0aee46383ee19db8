"""An interrupted write resumes in place and matches an uninterrupted write byte for byte."""

from functools import partial
from pathlib import Path

import pytest

from mortise.llm import shard_files
from mortise.llm.token_store import write_token_store
from mortise.llm.warc import write_warc
from tests.support.frames import collect_sorted_rows

WRITERS = {
    "archives": partial(
        write_warc, id_column="doc_id", payload_column="text", shard_bytes=8000
    ),
    "tokens": partial(write_token_store, end_id=1, shard_bytes=3000),
}


def list_data_files(directory: Path) -> list[Path]:
    return sorted(path for path in directory.glob("[a-z]*") if path.is_file())


def get_modification_times(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("write", WRITERS.values(), ids=WRITERS)
def test_resume_writes_only_missing_shards(spark, tmp_path, monkeypatch, write):
    # The pages are synthetic test data.
    pages = [
        (n or None, f"http://a.test/{n}", f"page {n % 40} " * 30) for n in range(60)
    ]
    pages_df = spark.createDataFrame(pages, "doc_id bigint, url string, text string")
    baseline_dir = tmp_path / "whole"
    resume_dir = tmp_path / "stopped"
    expected = collect_sorted_rows(write(pages_df, str(baseline_dir)))
    original_write_shards = shard_files.write_sorted_shards

    def fail_after_two_shards(df, folder, order_by, bounds, *args):
        first_shards_df = df.filter(
            f"{order_by[0]} IS NULL OR {order_by[0]} < {bounds[1]}"
        )
        original_write_shards(
            first_shards_df, folder, order_by, bounds, *args
        ).collect()
        raise InterruptedError

    def fail_before_commit(entries, folder):
        no_marker_writer = entries.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        no_marker_writer.json(f"{folder}/{shard_files.MANIFEST_DIR}")
        raise InterruptedError

    def run_interrupted_write(step: str, failing_stub) -> None:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(shard_files, step, failing_stub)
            write(pages_df, str(resume_dir), origin="first")
        assert not shard_files.is_complete(spark, str(resume_dir))

    run_interrupted_write("write_sorted_shards", fail_after_two_shards)
    assert len(list_data_files(resume_dir)) == 2 < len(list_data_files(baseline_dir))
    mtimes_before = get_modification_times(resume_dir)
    run_interrupted_write("commit_manifest", fail_before_commit)

    for mismatched_options in (
        {},
        {"origin": "second"},
        {"origin": "first", "shard_bytes": 999},
    ):
        with pytest.raises(FileExistsError):
            write(pages_df, str(resume_dir), **mismatched_options)
    assert (
        collect_sorted_rows(write(pages_df, str(resume_dir), origin="first"))
        == expected
    )
    assert mtimes_before.items() < get_modification_times(resume_dir).items()
    for resumed, baseline in zip(
        list_data_files(resume_dir), list_data_files(baseline_dir), strict=True
    ):
        assert (resumed.name, resumed.read_bytes()) == (
            baseline.name,
            baseline.read_bytes(),
        )
