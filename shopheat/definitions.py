"""Reference SQL definitions for jobs whose results can be specified exactly.

Each definition is a `<job>.sql` file in the job's package. It is written for DuckDB, for clarity
rather than performance, and the tests compare the job's output against it.
"""

from importlib import resources

from shopheat.jobs import Job


def inline_shared_views(sql: str) -> str:
    """Combine a query with the views in `shared_views.sql` into one self-contained statement."""
    views = (
        resources.files("shopheat")
        .joinpath("shared_views.sql")
        .read_text(encoding="utf-8")
    )
    return f"{views}SELECT * FROM (\n{sql}\n)"


def load_sql_definition(job: Job, name: str | None = None) -> str | None:
    """Load the job's reference SQL as a self-contained statement, or return None if it has none.

    `name` selects another file in the job's package, e.g. one covering only deterministic columns.
    """
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package).joinpath(f"{name or job.__name__}.sql")
    if not sql_file.is_file():
        return None
    return inline_shared_views(sql_file.read_text(encoding="utf-8"))
