"""Tests for the command-line interface."""

import inspect
import json

import pytest

from samefolk import cli
from tests.support import get_published_dir, read_records


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_every_job_has_help_and_accepts_spark_and_data_dir(capsys):
    parser = cli.build_parser()
    for name, job in cli.JOBS.items():
        inspect.signature(job).bind(spark=None, data_dir="data")
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out and name in parser.format_help()


def test_passes_options_to_job_and_saves_result(spark, odd_data, output_dir, capsys):
    cli.main(
        ["tier_counts", odd_data, "--review-threshold", "0", "--output-dir", output_dir]
    )
    tier_counts = {
        row["tier"]: row["pairs"]
        for row in read_records(
            get_published_dir(spark, output_dir, "tier_counts"), "result"
        )
    }
    assert tier_counts["discarded"] == 0 < tier_counts["needs_review"]
    assert "needs_review" in capsys.readouterr().out


def test_loads_rules_and_comparisons_from_settings_file(odd_data, tmp_path, capsys):
    settings = {
        "blocking_rules": ["substr(l.email, 1, 3) = substr(r.email, 1, 3)"],
        "comparisons": [
            {"column": "name", "measure": "jaro_winkler", "bounds": [0.95]}
        ],
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    cli.main(
        [
            "configured_comparisons",
            odd_data,
            "--settings",
            str(tmp_path / "settings.json"),
        ]
    )
    assert "|match_key|gamma_name|\n" in capsys.readouterr().out


def test_missing_input_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="kpi_report: There is no shop_customers"):
        cli.main(["kpi_report", str(tmp_path), "--no-include-hard-cases"])
