"""DuckDB SQL reference implementations of selected corpus queries, not intended to scale."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the SQL for the named query, which expects a view named after each input table."""
    return (files(__name__) / f"{name}.sql").read_text()
