"""Brute-force reference implementations of ``reports`` in DuckDB SQL. The tests compare the two."""

from importlib.resources import files


def read_report_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
