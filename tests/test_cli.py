"""Tests for the command-line interface."""

import pytest

from heliofleet.cli import main


def test_job_prints_reports_and_accepts_options(store, awkward_dir, capsys):
    assert main(["check-quality", awkward_dir, store.root, "--sun-up", "5"]) == 0
    stdout = capsys.readouterr().out
    assert "\noutages\n(no rows)\n" in stdout and "pct_complete" in stdout


def test_builtin_query_is_saved_as_report(store, awkward_dir):
    assert main(["query", awkward_dir, store.root, "table_counts"]) == 0
    assert store.report("table_counts").count() == 4


def test_stream_without_input_exits_successfully(store, tmp_path):
    assert main(["stream", str(tmp_path / "inbox"), store.root, "readings"]) == 0


def test_strict_load_fails_and_reports_rejection_reason(store, awkward_dir, capsys):
    assert main(["load-feeds", awkward_dir, store.root, "--strict"]) == 1
    assert "bad_time" in capsys.readouterr().err


def test_alerts_stream_requires_store_option(capsys):
    with pytest.raises(SystemExit):
        main(["stream", "in", "out", "alerts"])
    assert "needs --store" in capsys.readouterr().err
