"""Compare a Spark result with rows from DuckDB or Python, ignoring row order."""

from __future__ import annotations

import math

import duckdb

TABLES = [
    "linkage_lines", "play_lines", "item_name_lines", "alias_lines", "trip_rows", "zone_maps", "geo_features",
]


def duck_rows(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(actual: list, expected: list, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Rows must match as multisets; floats within a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=max(rel, 1e-6), abs_tol=max(abs_tol, 1e-6)), (ra, re_)
            else:
                assert x == y, (ra, re_)


def spark_rows(df, columns: list = None) -> list:
    if columns:
        df = df.select(*columns)
    return [tuple(r) for r in df.collect()]
