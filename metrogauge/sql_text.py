"""Loader for the reference SQL that specifies what each query computes.

The statements live in a ``sql`` folder next to each package's queries. They are written for DuckDB against the
dataset tables and share no code with the Spark jobs, so the tests use them as an independent check. A statement
can include another as a subquery with a ``$name`` placeholder.
"""

from pathlib import Path
from string import Template

PACKAGE_FOLDER = Path(__file__).parent


def find_sql_files(*extra_folders: Path) -> dict[str, Path]:
    return {
        path.stem: path
        for folder in (PACKAGE_FOLDER, *extra_folders)
        for path in folder.rglob("*.sql")
    }


def load_sql(name: str, *extra_folders: Path) -> str:
    """Load the statement ``name`` from the package or ``extra_folders``, recursively inlining its subqueries."""
    template = Template(
        find_sql_files(*extra_folders)[name].read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            ref: f"(\n{load_sql(ref, *extra_folders)})"
            for ref in template.get_identifiers()
        }
    )
