"""Reference SQL definitions, in DuckDB's dialect, that the tests use to validate job results.

The queries live in the ``sql`` directories next to the jobs and favour obvious correctness over performance.
A file declares its dependencies on other definitions in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def find_definition_files() -> dict[str, Path]:
    """Return the path of every SQL definition, keyed by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_sql(name: str) -> str:
    """Build a single query for ``name`` with its dependencies as CTEs, so it needs only the input tables."""
    files = find_definition_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = files[cte_name].read_text(encoding="utf-8")
            for dependency in " ".join(_USES_PATTERN.findall(sql)).split():
                add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
