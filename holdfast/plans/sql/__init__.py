"""Single-node reference implementations of the jobs in DuckDB SQL.

``<job>.sql`` reads the input tables as views of the same name, and the tests compare each job's
output with it. ``${name}`` expands to the contents of ``name.sql``, here or in ``shared/``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def exists(job: str) -> bool:
    """Return whether the job has a reference SQL file."""
    return (_SQL_DIR / f"{job}.sql").is_file()


def load(name: str) -> str:
    """Load the named SQL file and recursively expand its includes."""
    directory = _SQL_DIR if exists(name) else _SQL_DIR / "shared"
    sql = (directory / f"{name}.sql").read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(lambda match: load(match[1]), sql)
