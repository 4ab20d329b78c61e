"""Reference SQL definitions of the job outputs.

Most jobs have a ``.sql`` file of the same name next to their code. It defines the expected result in
straightforward DuckDB SQL, without optimising for scale, and the tests compare the job's output against it.
A query can reference another with a ``${name}`` placeholder.
"""

import re
from functools import cache
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


@cache
def sql_definition(name: str) -> str:
    """Return the query ``name`` with placeholders expanded. It reads from views named after the input tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{sql_definition(match[1])})", template
    )
