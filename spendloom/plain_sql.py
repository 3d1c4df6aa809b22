"""Reference implementations of the jobs in plain SQL, run by DuckDB over views named after the input tables.

The queries are in the `sql` directories next to the jobs. They are written for clarity and share no code with the Spark
plans, so the tests use them as an independent oracle. A query may select from any other query by its file name.
"""

import re
from functools import cache
from importlib.resources import files

from spendloom.functions.text import WHITE_SPACE
from spendloom.jobs import JOB_PACKAGES


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_files = (
        file for package in JOB_PACKAGES for file in (files(package) / "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def has_plain_sql(name: str) -> bool:
    """Return whether the named result has a reference query. Estimates and fitted models have none."""
    return name in _load_sql_statements()


def build_plain_sql(name: str) -> str:
    """Build a self-contained query for the named result, using the jobs' default dates and options."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        statement = _load_sql_statements()[cte_name]
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
            if has_plain_sql(dependency) and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = statement

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statement})"
        for cte_name, statement in ctes.items()
    )
    whitespace_sql = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)
    return f"WITH {definitions}\nSELECT * FROM {name}".replace(
        ":white_space", f"({whitespace_sql})"
    )
