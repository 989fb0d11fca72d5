"""Tests for the command-line interface."""

import pytest

from cratewise.cli import build_parser, main
from cratewise.jobs import discover_jobs


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_parses_typed_options_and_writes_output(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "daily_report_counts",
            awkward_dir,
            "--period",
            "2026-01-01..2026-01-05",
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 5


def test_accepts_streaming_options_as_flags(spark, empty_dir, tmp_path, capsys):
    main(
        [
            "stream_promo_attribution",
            empty_dir,
            "--state-dir",
            str(tmp_path),
            "--batch-bytes",
            "1",
        ]
    )
    assert "promo_id" in capsys.readouterr().out and (tmp_path / "checkpoint").is_dir()


def test_invalid_option_value_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["dq_future_date", "anywhere", "--as-of", "tomorrow"])
    assert "--as-of" in capsys.readouterr().err
