"""DuckDB reference queries used to validate the output of the Spark jobs.

Each query lives in a ``.sql`` file next to the code it mirrors and reads views named after the
source tables. A ``$name`` placeholder expands to the named query as a subquery. The queries share
no code with the Spark implementation and are written for clarity rather than scale.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_query(name: str) -> bool:
    return name in _find_sql_files()


def load_query(name: str) -> str:
    return expand_query_references(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_query_references(sql: str) -> str:
    """Replace each ``$name`` placeholder with the named query as a subquery."""
    tmpl = Template(sql)
    return tmpl.substitute(
        {name: f"(\n{load_query(name)})" for name in tmpl.get_identifiers()}
    )
