"""Comparison helpers: DuckDB as an independent engine and tolerant row matching."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb

INPUT_TABLES = ["demand_docs", "demand_readings", "energy_envelopes", "game_rows", "game_envelopes", "raw_games", "fetched_readings"]


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _is_float(v) -> bool:
    return isinstance(v, float)


def _split(row):
    """Non-float fields form the match key; float fields are compared with a tolerance."""
    key = tuple(("f",) if _is_float(v) else ("v", repr(v)) for v in row)
    floats = tuple(v for v in row if _is_float(v))
    return key, floats


def _close(a: float, b: float, rel: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=rel)


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    """Same multiset of rows; floats equal within ``rel`` relative tolerance."""
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    groups_a, groups_e = defaultdict(list), defaultdict(list)
    for r in actual:
        k, f = _split(r)
        groups_a[k].append(f)
    for r in expected:
        k, f = _split(r)
        groups_e[k].append(f)
    missing = [k for k in groups_e if len(groups_e[k]) != len(groups_a.get(k, []))]
    assert not missing, f"keys differ, e.g. expected {missing[:3]}; actual has {list(groups_a)[:3]}"
    for k, fe in groups_e.items():
        fa = sorted(groups_a[k], key=lambda t: [(-1e308 if math.isnan(x) else x) for x in t])
        fe = sorted(fe, key=lambda t: [(-1e308 if math.isnan(x) else x) for x in t])
        for x, y in zip(fa, fe):
            assert all(_close(a, b, rel) for a, b in zip(x, y)), f"values differ at {k}: {x} vs {y}"
