"""Load the `.sql` files stored next to the jobs: DuckDB equivalents used to cross-check them."""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def statement_names() -> list[str]:
    return sorted(path.stem for path in _find_sql_files("*"))


def load_statement(name: str) -> str:
    """Return a SQL statement that depends only on the input tables.

    Statements listed on a `-- uses:` line are inlined recursively as CTEs.
    """
    (path,) = _find_sql_files(name)
    sql = path.read_text(encoding="utf-8")
    dependencies = [
        dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{dep} AS (\n{load_statement(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def _find_sql_files(name: str) -> list[Path]:
    return list(Path(__file__).parents[1].rglob(f"{name}.sql"))
