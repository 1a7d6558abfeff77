"""Reference SQL of the queries, for testing them against an independent engine.

Each ``sql/<name>.sql`` file states what one query returns, as plain SQL over
tables named ``movies``, ``ratings``, ``tags`` and ``report_requests`` (the
raw tables, before any cleaning).  Parameters are written ``${name}`` and
rendered as SQL literals by :func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources
from string import Template


def literal(value) -> str:
    """A Python value as an SQL literal; lists become comma-separated literals."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, (list, tuple)):
        return ", ".join(literal(v) for v in value)
    raise TypeError(f"no SQL literal for {value!r}")


def reference_sql(name: str, **params) -> str:
    """The reference SQL of query file ``name`` with ``params`` substituted."""
    node = resources.files("filmtally.plans").joinpath("sql")
    for part in f"{name}.sql".split("/"):
        node = node.joinpath(part)
    text = node.read_text(encoding="utf-8")
    return Template(text).substitute({k: literal(v) for k, v in params.items()})


def available() -> list[str]:
    """Names of all reference SQL files (``steps/<name>`` for the step queries)."""
    folder = resources.files("filmtally.plans").joinpath("sql")
    names = []
    for p in folder.iterdir():
        if p.name.endswith(".sql"):
            names.append(p.name[:-4])
        elif p.is_dir():
            names.extend(f"{p.name}/{q.name[:-4]}" for q in p.iterdir() if q.name.endswith(".sql"))
    return sorted(names)
