"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Tables are views named after the landed tables. Each ``<job>.sql`` file is
the reference for the job of that name; a line ``-- include: <part>`` is
replaced by the shared common-table expressions in ``common/<part>.sql``
(message checks and decoding, gold from model runs). The decoding part
escapes raw CR, LF and TAB inside the JSON text before DuckDB parses it;
those are the control characters the bus carries.
"""

from __future__ import annotations

import os
import re

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
_INCLUDE = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def _expand(sql: str) -> str:
    return _INCLUDE.sub(lambda m: _read(os.path.join(_SQL_DIR, "common", m.group(1) + ".sql")).rstrip(), sql)


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_SQL_DIR)):
        if name.endswith(".sql"):
            out[name[:-4]] = _expand(_read(os.path.join(_SQL_DIR, name)))
    return out
