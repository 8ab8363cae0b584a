"""Run SQL files against the warehouse and export each full result set as CSV."""

import logging
import re
from functools import partial
from importlib.resources import files
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flapboard.concurrency import run_concurrently
from flapboard.plans.views import register_referenced_views
from flapboard.sources.literals import literal_df
from flapboard.sources.publishing import StagedOutput
from flapboard.sources.tables import Folder, Source, open_tables

# SQL files bundled in the package's ``analyses`` directory.
STANDARD_ANALYSES = (
    "peak_hour",
    "platform_bottlenecks",
    "destinations_and_punctuality",
    "delay_evolution",
)

# RFC 4180: quotes are escaped by doubling; whitespace and line breaks in values are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_EXPORT_SUMMARY_SCHEMA = """analysis string, result_number int, header string, rows_written bigint,
    empty_cells bigint"""

_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""

logger = logging.getLogger(__name__)


def export_analysis_results(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    sql_files: list[str] | None = None,
    preview_rows: int = 25,
) -> DataFrame:
    """Export each query result as CSV to ``TARGET/ANALYSIS_NUMBER`` and return a summary.

    ``sql_files`` defaults to the four standard analyses. Statements are separated by semicolons and
    reference stored tables and reports by name. Each result's row count and first ``preview_rows``
    rows are logged. A rerun replaces an analysis's exports and removes those of deleted statements.
    """
    default_paths = [
        files("flapboard") / "analyses" / f"{name}.sql" for name in STANDARD_ANALYSES
    ]
    paths = [Path(path) for path in sql_files or default_paths]
    analyses = {path.stem: _read_sql_statements(path) for path in paths}
    if len(analyses) < len(paths):
        raise ValueError(
            "two analysis files have the same name, and so would their exports"
        )

    register_referenced_views(
        open_tables(spark, source), " ".join(chain.from_iterable(analyses.values()))
    )
    results = {}
    for analysis, statements in analyses.items():
        result_dfs = [df for df in map(spark.sql, statements) if df.columns]
        results |= {(analysis, number): df for number, df in enumerate(result_dfs, 1)}
    if not results:
        raise ValueError("no statement returns a result")

    exports = StagedOutput(spark, target)
    export = partial(_export_result, exports, preview_rows)
    summaries = run_concurrently(
        spark, [partial(export, *key, df) for key, df in results.items()]
    )
    exports.switch(
        *(name for name in exports.published() if name.rpartition("_")[0] in analyses)
    )
    return literal_df(spark, summaries, _EXPORT_SUMMARY_SCHEMA)


def _read_sql_statements(path: Path) -> list[str]:
    """Read a SQL file, strip comments, and split it into statements on unquoted semicolons."""
    if not path.is_file():
        raise FileNotFoundError(f"there is no analysis file {path}")
    sql = path.read_text(encoding="utf-8")
    sql = re.sub(
        rf"(?s)({_QUOTED_PATTERN})|--[^\n]*|/\*(?!\+).*?\*/",
        lambda match: match[1] or " ",
        sql,
    )
    return [
        stmt
        for stmt in re.findall(rf"(?s)(?:{_QUOTED_PATTERN}|[^;])+", sql)
        if stmt.strip()
    ]


def _export_result(
    exports: StagedOutput,
    preview_rows: int,
    analysis: str,
    number: int,
    result: DataFrame,
) -> tuple[str, int, str, int, int]:
    """Write one result as CSV, then read back its header, row count and empty cell count."""
    path = exports.staged_path(f"{analysis}_{number}")
    # Without quotes, a row whose only cell is null would be a blank line, which readers skip.
    result.write.options(**_CSV_OPTIONS, quoteAll=len(result.columns) == 1).csv(path)
    exported_df = result.sparkSession.read.options(**_CSV_OPTIONS).csv(path)
    empty_count_expr = "size(filter(array(*), cell -> nvl(cell, '') = ''))"
    row_count, empty_cell_count = exported_df.selectExpr(
        "count(*)", f"nvl(sum({empty_count_expr}), 0)"
    ).first()
    if logger.isEnabledFor(logging.INFO):
        lines = [exported_df.columns, *exported_df.take(preview_rows)]
        preview = "\n".join(" | ".join(cell or "" for cell in line) for line in lines)
        logger.info("%s, result %d: %d rows\n%s", analysis, number, row_count, preview)
    return analysis, number, ",".join(exported_df.columns), row_count, empty_cell_count
