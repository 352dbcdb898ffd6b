"""Helpers comparing a Spark result with rows computed by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("employees", "employee_survey", "manager_survey", "in_time", "out_time",
          "badge_swipes", "badge_readers", "employment_register")


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return value.isoformat()
    if isinstance(value, bool):
        return int(value)
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False)]


def _sort_key(row, float_positions):
    def part(i, v):
        if v is None:
            return (0, 0.0, "")
        if i in float_positions:
            return (1, round(float(v), 8), "")
        return (1, 0.0, str(v))
    return tuple(part(i, v) for i, v in enumerate(row))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    """Same column names, same multiset of rows; floats equal within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    columns = list(actual.columns)
    a, e = _rows(actual, columns), _rows(expected, columns)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    floats = {i for i, c in enumerate(columns)
              if any(isinstance(r[i], float) for r in a + e)}
    a.sort(key=lambda r: _sort_key(r, floats))
    e.sort(key=lambda r: _sort_key(r, floats))
    for ra, re_ in zip(a, e):
        for i, (x, y) in enumerate(zip(ra, re_)):
            if i in floats and x is not None and y is not None:
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (
                    columns[i], ra, re_)
            else:
                assert x == y, (columns[i], ra, re_)
