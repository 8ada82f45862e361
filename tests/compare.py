"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parents[1] / "spendflow" / "plans" / "sql"
TABLES = ("bills", "bill_archive", "record_items", "outcome_daily")


def duckdb_for(data_root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per input table, times in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 2)))
        else:
            out.append((2, str(v)))
    return out


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Equal as multisets; floats equal within a relative or absolute tolerance."""
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    a_rows, e_rows = rows_of(actual), rows_of(expected)
    for i, (a, e) in enumerate(zip(a_rows, e_rows)):
        assert len(a) == len(e), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {a} != {e}"
            else:
                assert x == y, f"row {i} col {j}: {a!r} != {e!r}"


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    if columns is not None:
        df = df.select(*columns)
    return [tuple(r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None) -> list[tuple]:
    rel = con.sql(sql)
    if columns is not None:
        rel = rel.select(*[f'"{c}"' for c in columns])
    return [tuple(r) for r in rel.fetchall()]
