"""Reference SQL queries that define each job's expected output, run in DuckDB on a snapshot.

Each package keeps its queries in its `sql` directory. They favour clarity over speed, and the
tests compare the Spark jobs' results against them.
"""

from importlib.resources import files


def load_spec_sql(package: str, query_name: str) -> str:
    """Load a package's reference query with the shared views prepended."""
    return with_shared_views(read_sql(package, query_name))


def with_shared_views(query: str) -> str:
    """Prepend the shared views as CTEs to make the query self-contained."""
    return f"WITH\n{read_sql('clickloom.sources', 'shared_views')}\nSELECT * FROM (\n{query})"


def read_sql(package: str, query_name: str) -> str:
    """Read the raw text of a query from a package's `sql` directory."""
    return (files(package) / "sql" / f"{query_name}.sql").read_text(encoding="utf-8")
