"""Tests for the command-line interface."""

import pytest

from flapboard.cli import EXIT_DEGRADED, main
from flapboard.sources.schemas import INGESTION_RUNS
from tests import rows


def test_help_lists_jobs_reports_and_streams(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    for command in ("refresh-warehouse", "hub-leaderboard", "start-poll-ingest"):
        assert command in help_text


def test_report_accepts_options_and_writes_csv(spark, odd, tmp_path):
    output_args = ["--output", str(tmp_path / "out"), "--output-format", "csv"]
    assert main(["recent-runs", str(odd), "--limit", "2", *output_args], spark) == 0
    (path,) = (tmp_path / "out").glob("*.csv")
    assert [line.split(",")[0] for line in path.read_text().splitlines()] == [
        "run_id",
        "87",
        "84",
    ]


@pytest.mark.parametrize(
    ("now", "status"), [("2027-01-04T07:30", 0), ("2027-01-05", EXIT_DEGRADED)]
)
def test_exit_code_reflects_health_status(spark, tmp_path, now, status):
    source = rows.write_tables(tmp_path, ingestion_runs=[rows.ingestion_run(1)])
    assert main(["health-snapshot", str(source), "--now", now], spark) == status


def test_stream_output_is_queryable_with_sql(spark, tmp_path, capsys):
    landing = tmp_path / "landing"
    warehouse = str(tmp_path / "warehouse")
    for run_id in (41, 42):
        rows.write_rows(
            landing / f"{run_id}.parquet", INGESTION_RUNS, [rows.ingestion_run(run_id)]
        )
    main(
        ["start-freshness-tracking", str(landing), warehouse, "--files-per-batch", "1"],
        spark,
    )
    main(
        ["run-sql", warehouse, "SELECT last_run_id * runs FROM station_freshness"],
        spark,
    )
    assert "84|" in capsys.readouterr().out


def test_since_option_filters_report_by_date(spark, tmp_path, capsys):
    runs = [
        rows.ingestion_run(770 + day, started_utc=rows.MONDAY.replace(day=day))
        for day in (1, 2)
    ]
    source = rows.write_tables(tmp_path, ingestion_runs=runs)
    main(["recent-runs", str(source), "--since", "2027-01-02"], spark)
    stdout = capsys.readouterr().out
    assert "772" in stdout and "771" not in stdout
