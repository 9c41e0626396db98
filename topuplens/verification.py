"""DuckDB reference queries for verifying job results.

The queries are in the `sql` directory next to the jobs. They are written for clarity, not for scale,
and expect each input table to be registered as a view of the same name.
"""

from importlib.resources import files


def load_duckdb_sql(package: str, name: str) -> str:
    """Load the query `name` from a subpackage, with the shared CTEs it needs to run."""
    return with_shared_ctes(_read(package, name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as `recharges` and `dictionary`, to a query."""
    return f"{_read('operators', 'orders_and_dictionary')}SELECT * FROM (\n{query})"


def _read(package: str, name: str) -> str:
    return (files("topuplens") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
