"""DuckDB reference queries used to test job output.

Each job's query is in ``sql/<job>.sql`` next to its module. A first line of ``-- uses: a, b`` includes
other queries as CTEs with those names.
"""

import re
from importlib import resources

SQL_DIRS = ("plans/sql", "plans/sql/shared", "streaming/sql")


def build_job_sql(name: str) -> str:
    """Build the self-contained query for job ``name``. It expects views named after the input tables."""
    ctes: dict[str, str] = {}
    _collect_sql_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _collect_sql_dependencies(name: str, ctes: dict[str, str]) -> None:
    candidates = [
        resources.files(__package__) / sql_dir / f"{name}.sql" for sql_dir in SQL_DIRS
    ]
    files = [file for file in candidates if file.is_file()]
    if not files:
        raise LookupError(f"There is no SQL statement named {name}.")
    sql = files[0].read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.+)", sql)
    for dependency in uses_match[1].split(", ") if uses_match else []:
        _collect_sql_dependencies(dependency, ctes)
    ctes.setdefault(name, sql)
