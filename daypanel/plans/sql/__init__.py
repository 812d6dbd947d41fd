"""Reference implementations of the jobs in DuckDB SQL, over views named after the input tables.

The statements favor clarity over scalability, and the tests compare job output against them. In a
SQL file, ``${name}`` is a placeholder for the statement in ``name.sql``.
"""

import re
from importlib.resources import files


def expand_subqueries(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)


def load_statement(name: str) -> str:
    """Return the fully expanded SQL statement for the job or shared subquery ``name``."""
    return expand_subqueries(
        (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    )


def has_statement(name: str) -> bool:
    """Return whether the job ``name`` has reference SQL. Jobs that fit models do not."""
    return (files(__name__) / f"{name}.sql").is_file()
