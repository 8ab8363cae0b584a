"""Tests for running SQL scripts and exporting their results as CSV."""

import csv
import logging

import pytest

from flapboard.jobs.analyses import export_analysis_results
from flapboard.statements import load_statement
from tests import rows
from tests.comparing import run_sql

STANDARD_ANALYSES = {
    "peak_hour": ["busiest_hours", "station_peak_hours", "busiest_vs_worst_hour"],
    "platform_bottlenecks": [
        "platform_pressure",
        "station_platform_comparison",
        "platform_rank_divergence",
        "platform_hour_grid",
    ],
    "destinations_and_punctuality": [
        "top_destinations",
        "destination_morning_ratio",
        "hub_leaderboard",
        "service_class_performance",
    ],
    "delay_evolution": [
        "delay_trajectories",
        "worst_deteriorations",
        "disruption_days",
        "repeat_offenders",
        "occupancy_vs_delay",
    ],
}


def read_exported_rows(folder):
    """Read the data rows of a CSV export with a parser independent of Spark."""
    data_rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            data_rows += list(csv.reader(csv_file))[1:]
    return data_rows


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_standard_analyses_export_complete_results(spark, request, tables):
    folder = request.getfixturevalue(tables)
    summaries = export_analysis_results(spark, folder).collect()
    assert len(summaries) == 16
    for analysis, result_number, header, rows_written, empty_cells in summaries:
        columns, expected = run_sql(
            folder, load_statement(STANDARD_ANALYSES[analysis][result_number - 1])
        )
        assert sorted(header.split(",")) == sorted(columns)
        assert rows_written == len(expected)
        assert empty_cells == sum(
            cell in (None, "") for row in expected for cell in row
        )


def test_export_preserves_special_characters_and_overwrites_on_rerun(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "flapboard")
    names = [
        " padded ",
        'a "quote", a comma',
        "two\r\nlines\n",
        "#\\",
        "Zèle \N{STATION}",
        "",
    ]
    stations = [rows.station(str(index), name=name) for index, name in enumerate(names)]
    source = rows.write_tables(tmp_path / "in", stations=stations)
    script = tmp_path / "mine.sql"
    script.write_text("""-- The reader's own questions; there are two.
        CREATE OR REPLACE TEMP VIEW named AS SELECT * FROM stations;
        SELECT name, ';--' AS mark FROM named ORDER BY station_id; /* ; */
        SELECT standard_name FROM stations""")

    def export():
        options = {"sql_files": [str(script)], "preview_rows": 1}
        return export_analysis_results(
            spark, source, tmp_path / "out", **options
        ).collect()

    assert export() == [
        ("mine", 1, "name,mark", 6, 1),
        ("mine", 2, "standard_name", 6, 6),
    ]
    assert read_exported_rows(tmp_path / "out" / "mine_1") == [
        [name, ";--"] for name in names
    ]
    assert "mine, result 1: 6 rows" in caplog.text
    assert "padded" in caplog.text and "quote" not in caplog.text

    script.write_text("SELECT 0.1D + 0.2D AS sum;")
    export()
    assert [path.name for path in (tmp_path / "out").glob("[!_.]*")] == ["mine_1"]
    assert read_exported_rows(tmp_path / "out" / "mine_1") == [[repr(0.1 + 0.2)]]


def test_missing_sql_file_error_includes_filename(spark, empty):
    with pytest.raises(FileNotFoundError, match="nowhere.sql"):
        export_analysis_results(spark, empty, sql_files=["nowhere.sql"])
