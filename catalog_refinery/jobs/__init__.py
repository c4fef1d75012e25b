"""Named reports and table jobs, one function per name, each ``(spark, data_dir) -> DataFrame``.

Next to the job modules sit ``<name>.sql`` files: the same result stated as
plain SQL over the input tables (DuckDB dialect), used by the test-suite as an
independent statement of what each job returns.  A file may include another
one with ``{{other_name}}``, which is replaced by that file's query in
parentheses.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def sql_statement(name: str) -> str | None:
    """The SQL statement of job ``name`` with includes expanded, or None if there is none."""
    folder = resources.files(__name__)
    path = folder / f"{name}.sql"
    if not path.is_file():
        return None
    text = path.read_text(encoding="utf-8")

    def expand(match: re.Match) -> str:
        inner = sql_statement(match.group(1))
        if inner is None:
            raise KeyError(f"unknown SQL include {match.group(1)!r} in {name}.sql")
        return "(\n" + inner + "\n)"

    return _INCLUDE.sub(expand, text)
