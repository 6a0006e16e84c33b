"""Reference SQL for each job, in DuckDB's dialect, over views named after the input tables.

`sql/<name>.sql`, here or in the streaming package, defines the expected output of the job of that name.
A `{name}` placeholder expands to another query or to `sql/shared/<name>.sql`. Only tests run these queries.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"
STREAM_SQL_FOLDER = Path(__file__).parents[1] / "streaming" / "sql"


def names(sql_dir: Path = SQL_FOLDER) -> list[str]:
    return sorted(path.stem for path in sql_dir.glob("*.sql"))


def load_sql(name: str, sql_dir: Path = SQL_FOLDER) -> str:
    search_dirs = [sql_dir, SQL_FOLDER / "shared", SQL_FOLDER, STREAM_SQL_FOLDER]
    path = next(
        (
            path
            for directory in search_dirs
            if (path := directory / f"{name}.sql").exists()
        ),
        None,
    )
    if path is None:
        raise KeyError(f"No SQL is named {name}")
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: load_sql(match[1]),
        path.read_text(encoding="utf-8"),
    )
