"""Tests for the command-line interface."""

from datetime import datetime

from mortise import cli
from mortise.jobs import get_all_jobs
from tests.support.frames import collect_sorted_rows
from tests.support.inputs import make_input


def test_every_job_has_subcommand_and_documents_output_columns():
    parser = cli.build_parser()
    assert "revenue_by_category" in parser.format_help()
    for name, job in get_all_jobs().items():
        assert parser.parse_args([name, "somewhere"]).job is job
        assert "Columns" in job.__doc__


def test_main_passes_options_to_job_and_saves_result(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    reservations = [(1, 1, datetime(2025, 5, 1, 20)), (2, 1, datetime(2025, 5, 2, 20))]
    input_dir = make_input(tmp_path, diners=[(1, "Ida")], reservations=reservations)
    cli.main(["reservations_on_day", input_dir, store.root, "--day", "2025-05-02"])
    assert collect_sorted_rows(
        store.read("results/reservations_on_day"), "id", "name"
    ) == [(2, "Ida")]
