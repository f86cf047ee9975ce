"""Compare a Spark job with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "person_feed", "user_feed", "country_feed", "purchase_log", "contact_records", "contact_ages",
    "athlete_roster", "text_lines",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("s", bytes(v))
    if isinstance(v, list):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("s", v) if v is not None else ("z", None)


def _key(row):
    return tuple((x[0], x[1] if not isinstance(x[1], float) else round(x[1], 6)) if x[1] is not None else x for x in row)


def same_rows(spark_rows: list[tuple], sql_rows: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: repr(_key(r)))
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=lambda r: repr(_key(r)))
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} sql {len(b)}"
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if u[0] == "n" and w[0] == "n":
                if not math.isclose(u[1], w[1], rel_tol=rel, abs_tol=1e-6):
                    return False, f"{x} != {y}"
            elif u != w:
                return False, f"{x} != {y}"
    return True, ""
