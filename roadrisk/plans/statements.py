"""DuckDB reference queries for the jobs, stored in this package's `sql` directory.

The queries favour clarity over scalability, and the tests compare job output against them. Each
query can reference the input tables by name, as well as the results of the queries listed in its
`-- uses:` directive.
"""

import re
from importlib import resources

_SQL_DIR = resources.files("roadrisk.plans") / "sql"
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Return self-contained SQL for the named query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8").strip()
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def names() -> list[str]:
    """Return the names of all reference queries, including those used only as dependencies."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())
