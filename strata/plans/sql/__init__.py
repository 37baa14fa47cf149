"""DuckDB SQL stating what some queries return, over the landed tables as views.

Each `<query>.sql` file is one SELECT. A first-line comment `-- needs: a, b`
names other files whose results it reads as common table expressions.
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(os.path.abspath(__file__))

# Queries with columns of JSON text. Engines print JSON differently (key
# order, spacing, number spelling), so these compare only as JSON values.
JSON_COLUMNS = {"term_feed_rows": {"element"}, "term_key_documents": {"term_data"}}


def _read(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _needs(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
    return []


def _body(text: str) -> str:
    return "\n".join(l for l in text.splitlines() if not l.strip().startswith("--")).strip()


def resolve(name: str) -> str:
    """Self-contained SQL for `name`, with the files it needs inlined as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _needs(_read(n)):
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _body(_read(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_read(d))}\n)" for d in deps)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def names() -> list[str]:
    """Names of the queries that have expected-result SQL."""
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and not f.startswith("_"))


def all_sql(include_json_text: bool = False) -> dict[str, str]:
    """Self-contained SQL per query name; by default only queries whose columns
    compare as plain values (no JSON text)."""
    return {n: resolve(n) for n in names() if include_json_text or n not in JSON_COLUMNS}
