"""Test the command-line interface."""

import json

import pytest

from tallymill.cli import JOBS, main
from tests.compare import read_report_lines


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0
    assert "_path" in capsys.readouterr().out


def test_job_accepts_options_and_prints_metrics(spark, text_file, out, capsys):
    argv = ["top_linked_pages", text_file("crawl", "1: 2 3 3", "x"), out, "--n", "1"]
    assert main(argv) == 0
    assert read_report_lines(out) == ["3\t2"]
    assert json.loads(capsys.readouterr().out) == {"lines": 2, "skipped_lines": 1}

    assert main(argv) == 1
    assert "already exists" in capsys.readouterr().err


def test_missing_input_is_reported_without_traceback(spark, tmp_path, out, capsys):
    assert main(["orphan_pages", str(tmp_path / "nothing"), out]) == 1
    assert "Path does not exist" in capsys.readouterr().err


def test_query_result_is_written_as_parquet(spark, odd_dir, out, capsys):
    assert main(["query", "no_such_query", odd_dir, out]) == 1
    assert "league_members" in capsys.readouterr().err
    assert main(["query", "league_members", odd_dir, out]) == 0
    assert (
        spark.read.parquet(out).count()
        == json.loads(capsys.readouterr().out)["rows"]
        == 7
    )
