"""Reference SQL kept beside the jobs, for checking them with an independent engine.

Each ``<name>.sql`` file in the package states what one job returns, in
portable SQL over the raw tables (or over other reference queries it names on
a ``-- needs:`` line). ``reference_sql(name)`` returns one self-contained
statement with every needed query prepended as a common table expression.
"""

from __future__ import annotations

import pathlib
import re

_ROOT = pathlib.Path(__file__).resolve().parent
_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)


def _files() -> dict[str, pathlib.Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def available() -> list[str]:
    return sorted(_files())


def _body(path: pathlib.Path) -> tuple[str, list[str]]:
    text = path.read_text()
    m = _NEEDS.search(text)
    needs = [n.strip() for n in m.group(1).split(",")] if m else []
    return text.strip().rstrip(";"), needs


def reference_sql(name: str) -> str:
    files = _files()
    order: list[str] = []

    def visit(n: str, trail: tuple = ()) -> None:
        if n in order:
            return
        if n in trail:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(trail + (n,))}")
        for dep in _body(files[n])[1]:
            visit(dep, trail + (n,))
        order.append(n)

    visit(name)
    body = _body(files[name])[0]
    deps = order[:-1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(files[d])[0]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
