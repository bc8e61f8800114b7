"""Independent DuckDB reference implementations of the queries, used by tests to verify their results.

Each `sql/<name>.sql` file contains one SELECT over the input tables. A `-- uses: a, b` line declares
dependencies on other statements, which are made available as CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load the statements in this package and `extra_dirs`, keyed by name, with dependencies inlined as CTEs."""
    sql_files = (
        file
        for directory in (Path(__file__).parent, *extra_dirs)
        for file in directory.rglob("*.sql")
    )
    sql_by_name = {file.stem: file.read_text(encoding="utf-8") for file in sql_files}

    def resolve_dependencies(name: str) -> list[str]:
        uses_match = _USES_PATTERN.search(sql_by_name[name])
        direct_deps = uses_match[1].split(", ") if uses_match else []
        return list(
            dict.fromkeys(
                [
                    *(cte for dep in direct_deps for cte in resolve_dependencies(dep)),
                    name,
                ]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
            for cte in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
