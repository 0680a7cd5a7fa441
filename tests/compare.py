"""Row-set comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["medical_events", "patients", "physicians", "admission_types", "discharge_types",
          "code_map", "physician_history", "diagnosis_titles"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v)))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    return v


def rows_of_spark(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i]) for i in idx) for r in res.fetchall())


def compare(df, con, sql, ignore=("load_timestamp",)):
    """Return (ok, message). Columns are those of the SQL minus ``ignore``."""
    names = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    cols = [c for c in names if c not in ignore]
    missing = [c for c in cols if c not in df.columns]
    if missing:
        return False, f"columns missing from Spark result: {missing}"
    a, b = rows_of_spark(df, cols), rows_of_duck(con, sql, cols)
    if a == b:
        return True, f"{sum(a.values())} rows"
    only_a, only_b = a - b, b - a
    return False, (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
                   f"only spark e.g. {list(only_a)[:2]}; only sql e.g. {list(only_b)[:2]}")
