"""Row-multiset comparison of a Spark result with DuckDB rows, for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

TABLES = ["payment_messages", "settlement_rows", "pipeline_events", "run_metrics", "stream_progress"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, json_cols_hit: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _json_norm(v):
    if v is None:
        return None
    obj = json.loads(v)
    return _norm(_round_json(obj))


def _round_json(o):
    if isinstance(o, dict):
        return {k: _round_json(x) for k, x in o.items()}
    if isinstance(o, list):
        return [_round_json(x) for x in o]
    if isinstance(o, float):
        return round(o, 6)
    if isinstance(o, int) and not isinstance(o, bool):
        return round(float(o), 6)
    return o


def normalize(rows, columns, json_cols=()):
    out = []
    for r in rows:
        out.append(tuple(_json_norm(r[i]) if c in json_cols else _norm(r[i]) for i, c in enumerate(columns)))
    return Counter(out)


def compare(spark_df, con, sql: str, json_cols=(), ignore=()):
    """Return (ok, message) comparing the Spark result with the SQL result as multisets."""
    cols = [c for c in spark_df.columns if c not in ignore]
    got_rows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    want_raw = res.fetchall()
    missing = [c for c in cols if c not in dcols]
    if missing:
        return False, f"oracle lacks columns {missing}"
    idx = [dcols.index(c) for c in cols]
    want_rows = [tuple(r[i] for i in idx) for r in want_raw]
    got = normalize(got_rows, cols, json_cols)
    want = normalize(want_rows, cols, json_cols)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = list((got - want).items())[:3]
    lack = list((want - got).items())[:3]
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
                   f"only in spark {extra}; only in sql {lack}")
