"""Reference SQL specs that define the expected output of each job.

Each ``sql/<name>.sql`` file next to a job expresses its result in straightforward DuckDB SQL, without
optimizing for scale. The tests compare the Spark jobs against these specs. A spec may select from the input
tables and from other specs, which it declares as dependencies on a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_spec_names() -> list[str]:
    """Return the sorted names of all specs."""
    return sorted(_files())


def build_spec_sql(name: str, /, **overrides: str) -> str:
    """Build the named spec as a single query over the input tables.

    ``overrides`` maps dependency names to complete queries that replace them.
    """
    return with_dependencies(_files()[name].read_text(encoding="utf-8"), **overrides)


def with_dependencies(statement: str, /, **overrides: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    files = _files()
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            if name in ctes:
                continue
            body = overrides.get(name)
            if body is None:
                body = files[name].read_text(encoding="utf-8")
                resolve_dependencies(body)
            ctes[name] = f"{name} AS MATERIALIZED (\n{body})"

    resolve_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
