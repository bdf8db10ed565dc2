import json
import uuid

import pytest

from beatbook import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        job in help_text
        for job in (
            "full_refresh_run",
            "import_table",
            "stream_scoring",
            "hotspot_clusters",
        )
    )
    assert not any(
        helper in help_text
        for helper in ("run_ingest", "read_feed", "late_reports", "read_split")
    )


def test_options_are_passed_to_job(spark, small_dir, out):
    cli.main(["priority_gains", small_dir, "--top-percents", "3", "30", "--save", out])
    assert {row.top_pct for row in spark.read.parquet(out).collect()} == {3, 30}


def test_streaming_job_prints_output_table(small_dir, out, capsys):
    cli.main(
        [
            "stream_quality_monitor",
            small_dir,
            "--output-dir",
            out,
            "--files-per-batch",
            "1",
            "--show",
            "2",
        ]
    )
    assert "feed_day" in capsys.readouterr().out
