"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file computes the result of the job of the same name
directly over the input tables, registered as views under their table
names. The files exist to test the Spark plans against an independent,
straightforward formulation. Shared row sets are written once and inlined
where a file names them in braces, e.g. ``{shared_ticket_timeline}``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


@cache
def _raw(name: str) -> str:
    return resources.files("etlkit.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The self-contained SQL of ``name`` with shared row sets inlined."""
    sql = _strip_comments(_raw(name)).strip().rstrip(";")
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), sql)


def available() -> list[str]:
    """Names of all reference queries (shared row sets excluded)."""
    root = resources.files("etlkit.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))
    return [n for n in names if not n.startswith("shared_")]
