"""Shared test helpers: brute-force versions in plain Python over the same tables."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq


def load_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def unique_messages(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def json_object(text: str | None):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_text(value) -> str:
    return value if isinstance(value, str) else json.dumps(value)


def close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def rows_of(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
