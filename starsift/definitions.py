"""Reference SQL definitions of the query results.

Each package has one ``sql/<name>.sql`` file per result, in DuckDB's dialect and written for
clarity, not for scale. They never run in production: they document the expected results, and the
tests validate the Spark code against them. A ``-- uses: a, b`` line declares dependencies on other
definitions, which the file can then select from by name.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            definition = _read_sql(name)
            dependencies |= {**_resolve_dependencies(definition), name: definition}
    return dependencies


def with_definitions(sql: str) -> str:
    """Return a self-contained statement with all of the SQL's dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{definition})"
        for name, definition in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_definition(name: str) -> str:
    """Load the self-contained SQL definition of the named result."""
    return with_definitions(_read_sql(name))
