"""Compare a Spark result with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from aislehouse.plans.sql import reference_sql

TABLES = ("pos_lines", "sensor_events", "purchase_orders", "pos_changes", "order_changes")


def run_reference(tables_dir: str, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(reference_sql(name)).df()


def _norm(v):
    """Plain Python values: NULL-likes to None, numpy scalars unwrapped, dates as datetimes."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def differences(spark_df, ref: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-6, limit: int = 5) -> list[str]:
    """Row-multiset differences on the shared columns; floats compared with a tolerance."""
    cols = [c for c in spark_df.columns if c in ref.columns]
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    right = [tuple(_norm(v) for v in row) for row in ref[cols].itertuples(index=False, name=None)]
    out = []
    if len(left) != len(right):
        out.append(f"row count {len(left)} != {len(right)}")
    left.sort(key=_key)
    right.sort(key=_key)
    for a, b in zip(left, right):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    same = x is None and y is None
                else:
                    same = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_)
            else:
                same = x == y
            if not same:
                out.append(f"{c}: {x!r} != {y!r} in {a}")
                break
        if len(out) >= limit:
            break
    return out
