"""Reference SQL definitions of the jobs and reports, used to validate their output with DuckDB.

Each `sql/<name>.sql` file next to the code contains one SELECT over the extract tables. It can depend on
other files by declaring them in a `-- uses: <name>, <name>` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the paths of all SQL files in the package and `extra_dirs`, keyed by query name."""
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_dirs)
        for path in folder.rglob("*.sql")
    }


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Return the named query as self-contained SQL, with its dependencies prepended as CTEs."""
    paths = find_sql_files(*extra_dirs)
    queries: dict[str, str] = {}

    def add_query(query_name: str) -> None:
        sql = paths[query_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_query(dependency)
        queries.setdefault(query_name, sql)

    add_query(name)
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
