"""Helpers for the reference SQL (DuckDB) kept beside the jobs."""


def utc_timestamps(sql: str, columns: list[str]) -> str:
    """Present the listed zoned timestamp columns as naive UTC values, as Spark returns them."""
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql})"
