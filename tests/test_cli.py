"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import alert
from tests.comparison import values
from tillwatch import cli
from tillwatch.jobs import JOBS
from tillwatch.sources.tables import Table


def parse_job_args(job, *options):
    return cli.build_parser().parse_args(
        [job, "--data-dir", "in", "--output-dir", "out", *options]
    )


def test_report_is_written_and_printed(spark, inputs, output_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "start_session", lambda *_: spark)
    inputs.add(served_txns=[alert("minor"), alert("major", amount=99.0)])
    dir_args = ["--data-dir", inputs.path, "--output-dir", output_dir]
    cli.main(["top_alerts_per_city", *dir_args, "--count", "1"])
    assert "major" in capsys.readouterr().out
    report_df = Table(spark, f"{output_dir}/reports/top_alerts_per_city").read()
    assert values(report_df, "transaction_id", "city_alerts") == {"major": 2}
    cli.main(["export_recent_transactions", *dir_args])
    assert Table(spark, f"{output_dir}/exported_transactions").read().count() == 2


def test_all_jobs_are_listed_in_help_and_readme():
    usage = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in JOBS if name not in usage or f"`{name}`" not in readme
    ] == []
