"""DuckDB reference SQL for the queries, written independently of the Spark code.

Each definition is stored in an `sql` folder next to its query, in a file named after its result,
and may reference raw tables and other definitions by name. They favour clear correctness over
performance. The tests compare every query against its definition.
"""

import re
from pathlib import Path

LIBRARY = Path(__file__).parent


class SqlDefinitions:
    """SQL definitions loaded recursively from the `.sql` files in the given folders."""

    def __init__(self, *folders: Path):
        files = (
            file for folder in folders or [LIBRARY] for file in folder.rglob("*.sql")
        )
        self.texts = {
            file.stem: file.read_text(encoding="utf-8").strip() for file in files
        }

    def __contains__(self, name: str) -> bool:
        return name in self.texts

    def statement(self, name: str) -> str:
        """Build a single statement over the raw tables, with dependencies inlined as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in self.steps(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def steps(self, name: str) -> dict[str, str]:
        """Return the SQL for a definition and its transitive dependencies, in topological order."""
        sql_by_name = {}
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", self.texts[name]):
            if dependency in self:
                sql_by_name |= self.steps(dependency)
        return sql_by_name | {name: self.texts[name]}
