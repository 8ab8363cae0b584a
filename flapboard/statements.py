"""Reference SQL for the results of the reports and jobs, in DuckDB's dialect.

The statements are stored in each package's ``sql`` folder and refer to tables by name. Spark never
runs them: they are an independent implementation that the tests compare the DataFrame code against.
"""

import re
from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming", "models")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_statement(name: str) -> str:
    """Load ``NAME.sql``, recursively expanding each ``{{other}}`` include into a subquery."""
    for package in _PACKAGES:
        path = files("flapboard") / package / "sql" / f"{name}.sql"
        if path.is_file():
            sql = path.read_text(encoding="utf-8")
            return _INCLUDE_PATTERN.sub(
                lambda match: f"(\n{load_statement(match[1])})", sql
            )
    raise KeyError(f"no SQL statement named {name!r}")
