"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return f"{v:.6f}"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(normalize(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, source_dir: str, sql: str, ordered: bool = False) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against the SQL's rows, as multisets or in order."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    s_norm = [tuple(normalize(v) for v in r) for r in s_rows]
    d_norm = [tuple(normalize(v) for v in r) for r in d_rows]
    if ordered:
        if s_norm == d_norm:
            return True, f"{len(s_norm)} rows in order"
        return False, f"order or rows differ: spark {s_norm[:5]} vs sql {d_norm[:5]}"
    cs, cd = Counter(s_norm), Counter(d_norm)
    if cs == cd:
        return True, f"{len(s_norm)} rows"
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    return False, f"{len(s_norm)} vs {len(d_norm)} rows; only spark: {only_s}; only sql: {only_d}"
