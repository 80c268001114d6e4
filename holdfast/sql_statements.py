"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each statement is in the `sql` directory next to its job. They define the expected results that
the tests compare the jobs against, and favor clarity over scalability. A statement declares
its dependencies with a `-- uses: a, b` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _with_dependencies(name: str) -> list[str]:
    dependencies = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [*(n for dep in dependencies for n in _with_dependencies(dep)), name]
        )
    )


def statement_names() -> set[str]:
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Build the query `name` with its dependencies as CTEs. It expects views named after the input tables."""
    ctes = [
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _with_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
