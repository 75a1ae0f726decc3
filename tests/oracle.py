"""Comparing a Spark result with DuckDB SQL over the same Parquet folder."""

import datetime
import math
import os

import duckdb
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).df()


def norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        return [norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v)
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    return v


def close(a, b, tol=1e-9):
    a, b = norm(a), norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return str(a) == str(b)


def differences(got: pd.DataFrame, want: pd.DataFrame, tol=1e-9, limit=5):
    """Differences between two results, rows matched on their non-float columns."""
    if list(got.columns) != list(want.columns):
        return [f"columns {list(got.columns)} != {list(want.columns)}"]
    out = []
    if len(got) != len(want):
        out.append(f"rows {len(got)} != {len(want)}")
    keys = [c for c in got.columns if got[c].dtype.kind != "f"]

    def index(pdf):
        d = {}
        for rec in pdf.to_dict("records"):
            d.setdefault(tuple(str(norm(rec[k])) for k in keys), []).append(rec)
        for recs in d.values():
            recs.sort(key=lambda r: tuple(str(norm(r[c])) for c in pdf.columns))
        return d
    a, b = index(got), index(want)
    for k in sorted(set(a) | set(b), key=str):
        if k not in a or k not in b:
            out.append(f"{k} only in {'spark' if k in a else 'duckdb'}")
        else:
            for ra, rb in zip(a[k], b[k]):
                for c in got.columns:
                    if not close(ra[c], rb[c], tol):
                        out.append(f"{k} {c}: {ra[c]!r} != {rb[c]!r}")
        if len(out) >= limit:
            break
    return out
