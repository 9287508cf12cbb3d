"""Compare a Spark result with DuckDB expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = (
    "patients",
    "encounters",
    "claims",
    "claims_transactions",
    "conditions",
    "allergies",
    "observations",
    "imaging_studies",
    "medications",
    "group_members",
    "documents",
)


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"  # equal to itself, unlike the number, and not to NULL
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def canon_rows(rows, ordered: bool = False):
    out = [tuple(_canon(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def assert_matches_sql(df, source_dir: str, sql: str, ordered: bool = False, drop: tuple[str, ...] = ()) -> None:
    """The Spark frame equals the SQL result: same column names and the same multiset of rows."""
    cols, expected = duck_rows(source_dir, sql)
    keep = [c for c in df.columns if c not in drop]
    assert keep == [c for c in cols if c not in drop], (keep, cols)
    idx = [cols.index(c) for c in keep]
    actual = canon_rows([tuple(r) for r in df.select(*keep).collect()], ordered)
    want = canon_rows([tuple(r[i] for i in idx) for r in expected], ordered)
    assert len(actual) == len(want), (len(actual), len(want))
    mismatches = [(a, w) for a, w in zip(actual, want) if a != w]
    assert not mismatches, mismatches[:5]
