"""Helpers to compare a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter
from pathlib import Path

TABLES = ("mail_archive", "archive_files", "text_lines", "line_stream", "mail_labels",
          "mailing_lists")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with each table of the folder as a view."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_rows, duck_rows, digits: int = 10, show: int = 5) -> str:
    """Empty string when equal as multisets, else a short report."""
    a, b = as_multiset(spark_rows, digits), as_multiset(duck_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"spark rows {sum(a.values())}, duckdb rows {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")
