"""Brute-force DuckDB SQL reference implementations of some corpus queries, used by the tests to verify results."""

from pathlib import Path


def statement(name: str) -> str:
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()
