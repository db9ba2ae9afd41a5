"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("follow_lines", "post_lines", "term_count_lines", "post_topics", "seed_lines", "post_authors", "post_likes")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def same_rows(left: list[tuple], right: list[tuple], digits: int = 6) -> tuple[bool, str]:
    """Multiset equality after rounding floats; reports a few differences otherwise."""
    a = Counter(_norm(tuple(r), digits) for r in left)
    b = Counter(_norm(tuple(r), digits) for r in right)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, f"{len(left)} vs {len(right)} rows; only spark: {only_a}; only sql: {only_b}"


def close_rows(left: list[tuple], right: list[tuple], tol: float = 1e-9) -> tuple[bool, str]:
    """Like :func:`same_rows` but tolerant of float noise near rounding boundaries."""
    ok, msg = same_rows(left, right, 6)
    if ok:
        return ok, msg
    if len(left) != len(right):
        return False, msg
    def key(r):
        return tuple(str(_norm(x, 3)) for x in r)

    for x, y in zip(sorted(left, key=key), sorted(right, key=key)):
        for p, q in zip(_flat(x), _flat(y)):
            if isinstance(p, float) or isinstance(q, float):
                if p is None or q is None or not math.isclose(p, q, rel_tol=tol, abs_tol=tol):
                    return False, msg
            elif p != q:
                return False, msg
    return True, ""


def _flat(row):
    for v in row:
        if isinstance(v, (list, tuple)):
            yield from _flat(v)
        else:
            yield v
