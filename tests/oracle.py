"""Run reference SQL in DuckDB over the same Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "parroquia", "comunidad", "consejo_comunal", "vocero_comunal", "solicitud", "solicitud_cilindro",
    "almacen", "periodo", "features_parroquia_daily", "peticion_recomendacion", "ai_model_versions",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, dict) else sorted(v.items())) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9, ordered: bool = False):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"row {i} col {j}: {x} != {y}\n{a}\n{e}"
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"row {i} col {j}: {x} != {y}\n{a}\n{e}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"


def check_against_sql(df, tables_dir: str, sql: str, tol: float = 1e-9, ordered: bool = False):
    con = duck(tables_dir)
    expected = rows_of_duck(con, sql)
    actual = rows_of_spark(df)
    assert_same_rows(actual, expected, tol=tol, ordered=ordered)
    return actual
