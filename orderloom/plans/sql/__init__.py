"""Reference DuckDB SQL for a subset of the plans, using their default options.

Each statement reads the input tables as views of the same names and is not designed to scale.
"""

from importlib.resources import files


def load_sql_statements() -> dict[str, str]:
    """Return the SQL statements keyed by plan name."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return dict(
        sorted((file.name.removesuffix(".sql"), file.read_text()) for file in sql_files)
    )
