"""Comparison of Spark results with DuckDB results, as multisets of rows."""

import duckdb
import numpy as np
import pandas as pd

TABLES = ("positions", "withdrawals", "margin_call_events", "rate_ticks", "base_rates",
          "thresholds", "scenarios")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return df


def difference(a: pd.DataFrame, b: pd.DataFrame, rtol: float = 1e-9,
               atol: float = 1e-6) -> str | None:
    """None when both frames hold the same rows (floats within tolerance), else why not."""
    a, b = _norm(a), _norm(b)
    if list(a.columns) != list(b.columns):
        return f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="first").reset_index(drop=True)
    b = b.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in keys:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            x, y = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            if not ok.all():
                i = int(np.where(~ok)[0][0])
                return f"column {c} row {i}: {x[i]} vs {y[i]}"
        else:
            ne = ~((x == y) | (x.isna() & y.isna()))
            if ne.any():
                i = int(np.where(ne)[0][0])
                return f"column {c} row {i}: {x.iloc[i]!r} vs {y.iloc[i]!r}"
    return None
