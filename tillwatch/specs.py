"""Reference SQL statements (DuckDB dialect) that define each job's expected output.

Each is stored next to its job as ``<name>.sql`` and reads the input tables by name. A
``-- uses: a, b`` line makes the results of other statements available as the tables ``a`` and
``b``. The statements favour clarity over speed; the tests compare job output against them.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


def list_spec_names() -> list[str]:
    """Return the sorted names of all SQL specs."""
    return sorted(_load_statements())


def build_spec_sql(name: str) -> str:
    """Build the query for the named spec, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_statements()[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = []
    for line in _load_statements()[name].splitlines():
        if line.startswith(_USES_PREFIX):
            for dep in line.removeprefix(_USES_PREFIX).split(","):
                dependencies += _resolve_dependencies(dep.strip())
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
