"""Independent SQL (DuckDB dialect) stating what the warehouse queries return.

Each ``<name>.sql`` states what one query returns, over the raw tables
registered as views under their own names.  A file may start with a
``-- uses: a, b`` line naming other files it reads as relations; the loader
prepends those as common table expressions, in dependency order.  Tests run
the SQL in DuckDB and compare it with the Spark result.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)


def _text(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read().strip().rstrip(";")


def _deps(name: str) -> list[str]:
    m = _USES.search(_text(name))
    return [d.strip() for d in m.group(1).split(",") if d.strip()] if m else []


def _order(name: str, seen: list[str]) -> None:
    for d in _deps(name):
        if d not in seen:
            _order(d, seen)
            seen.append(d)


def expected_sql(name: str) -> str:
    """The self-contained SQL of ``name`` with its dependencies inlined as CTEs."""
    deps: list[str] = []
    _order(name, deps)
    body = _USES.sub("", _text(name)).strip()
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_USES.sub('', _text(d)).strip()}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def expected_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))
