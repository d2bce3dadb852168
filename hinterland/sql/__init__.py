"""SQL statements that state what some queries return, for cross-checking.

Each `<query>.sql` file in this folder is one SQL statement (DuckDB
dialect) over views named after the tables (gazetteer, charter_cities, ...).
Files whose name starts with an underscore are shared fragments: a
statement refers to `_name.sql` by writing `{{name}}`. The tests run the
statements on the same Parquet files and compare their rows with the
Spark jobs'.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _files() -> dict[str, str]:
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in resources.files(__name__).iterdir()
        if f.name.endswith(".sql")
    }


def _expand(text: str, files: dict[str, str], depth: int = 0) -> str:
    if depth > 10:
        raise ValueError("fragments nest too deeply")
    return _PLACEHOLDER.sub(lambda m: _expand(files["_" + m.group(1)].strip(), files, depth + 1), text)


def statements() -> dict[str, str]:
    """{query name: SQL text} for every statement in this package."""
    from hinterland.sql.catchment_rounds import STATEMENTS

    files = _files()
    out = {name: _expand(text, files) for name, text in files.items() if not name.startswith("_")}
    out.update({name: _expand(text, files) for name, text in STATEMENTS.items()})
    return out
