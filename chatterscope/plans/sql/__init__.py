"""The queries that SQL can state, written a second time for DuckDB so that the tests can compare the two.

``<query>.sql`` reads the input tables by name. It may also read the relations in ``shared/``, which it lists on a
line that starts with ``-- uses:``.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def list_sql_queries() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _resolve_relations(text: str) -> dict[str, str]:
    """The shared relations that a text needs, each after those that it needs itself."""
    needed = {}
    for line in text.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for name in line.removeprefix(_USES_DIRECTIVE).split():
                body = (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")
                needed |= _resolve_relations(body) | {name: body}
    return needed


def build_statement(query: str) -> str:
    """A query's SQL as one self-contained statement."""
    text = (_SQL_DIR / f"{query}.sql").read_text(encoding="utf-8")
    parts = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in (_resolve_relations(text) | {"answer": text}).items()
    )
    return f"WITH {parts}\nSELECT * FROM answer"
