"""Comparison helpers: a Spark result against a DuckDB reference result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["ladder_docs", "identity_docs", "roster_snapshots", "history_pages", "match_docs", "raw_matches"]


def data_dir(scale: str) -> str:
    """The folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf.astype(object).itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> int:
    """Spark rows equal the reference SQL's rows (as a multiset unless ``ordered``)."""
    got_rows = spark_df.collect()
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want_rows = cur.fetchall()
    assert list(spark_df.columns) == want_cols, (list(spark_df.columns), want_cols)
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    want = [tuple(_norm(v) for v in r) for r in want_rows]
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
