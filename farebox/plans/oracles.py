"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<name>.sql`` file, kept in the package of the job it checks
(``farebox/plans/sql`` and ``farebox/streaming/sql``), computes what the job
of the same name returns, over the input tables registered as views under
their own names.  ``{{other}}`` inside a file stands for the SQL of
``other.sql``, so staging is written once and reused by the files built on
it.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIRS = (Path(__file__).with_name("sql"), Path(__file__).parent.parent / "streaming" / "sql")
INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _file(name: str) -> Path:
    for d in SQL_DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(name)


def oracle_sql(name: str) -> str:
    text = _file(name).read_text()
    return INCLUDE.sub(lambda m: oracle_sql(m.group(1)).strip().rstrip(";"), text)


def oracle_queries() -> dict[str, str]:
    """Every reference query by job name."""
    names = sorted({p.stem for d in SQL_DIRS for p in d.glob("*.sql")})
    return {n: oracle_sql(n) for n in names}
