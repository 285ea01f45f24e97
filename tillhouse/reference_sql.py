"""DuckDB reference queries that the tests use to verify job output.

Each package has one file per job in its ``sql`` folder. A line such as ``-- uses: valid_carts``
declares dependencies on other files, which are included as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_reference_statements() -> dict[str, str]:
    """Load all reference queries, keyed by file stem, with their dependencies included as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        dependencies = [
            dependency
            for line in re.findall(r"^-- uses: (.+)$", sql_by_name[name], re.M)
            for dependency in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        cte_name
                        for dependency in dependencies
                        for cte_name in resolve_dependencies(dependency)
                    ),
                    name,
                ]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
