"""Tests for the command-line interface."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crawlframe import cli


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.mark.parametrize(
    "command", [[], *([name] for name in cli.COMMANDS)], ids=" ".join
)
def test_help_prints_usage_for_every_command(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: crawlframe" in capsys.readouterr().out


def test_all_commands_are_documented():
    documented = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "COMMANDS.md").read_text("utf-8"),
        re.MULTILINE,
    )
    assert documented == list(cli.COMMANDS)


def test_query_accepts_options_and_writes_result(run, awkward_dir, tmp_path):
    run("top_authors", awkward_dir, "--top", 3, "--output-dir", tmp_path)
    assert sorted(pq.read_table(tmp_path / "top_authors")["place"].to_pylist()) == [
        1,
        2,
        3,
    ]


def test_job_accepts_run_time_and_search_patterns(run, awkward_dir, tmp_path, capsys):
    options = [
        "--run-time",
        "2026-03-02T10:00",
        "--keyword",
        "cook",
        "--city",
        "^nowhere",
    ]
    run("job_report", awkward_dir, "--output-dir", tmp_path, *options)
    assert (tmp_path / "jobs_clean_20260302_100000").is_dir()
    stdout = capsys.readouterr().out
    assert "mention 'cook'" in stdout and "\n0 jobs match the search" in stdout


def test_job_that_writes_files_requires_output_dir(run, awkward_dir):
    with pytest.raises(SystemExit):
        run("book_catalogue", awkward_dir)
