"""DuckDB reference SQL that defines the expected result of each query.

Each query has a ``.sql`` file in its package's ``sql`` directory. The SQL is written for clarity
rather than scale, and runs against the relations that ``decoded_feeds.sql`` derives from
the tables. The tests compare Spark's output with the reference results.
"""

from importlib.resources import files


def load_sql_statements(package: str) -> dict[str, str]:
    """Load a package's reference queries as self-contained SQL statements, keyed by query name."""
    shared_sql = files("hitloom").joinpath("decoded_feeds.sql").read_text("utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{file.read_text('utf-8')})"
        for file in sorted(
            files(package).joinpath("sql").iterdir(), key=lambda file: file.name
        )
    }
