"""DuckDB statements of the text operators that SQL can express, used by the tests."""

from pathlib import Path


def reference_sql(name: str) -> str:
    return (Path(__file__).parent / f"{name}.sql").read_text()
