"""Shared fixtures: one local Spark session, and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

TABLES = ("recordings", "tracks_meta", "tracks", "conflict_windows", "predictions")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from lanewatch.session import build_session
    s = build_session("local[8]", "lanewatch-tests", {"spark.sql.shuffle.partitions": "8",
                                                      "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df_rows, columns, digits=6):
    out = []
    for r in df_rows:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same(spark_df, duck_rel, digits=6, rel_tol=1e-6):
    """Multiset equality of a Spark result and a DuckDB result, floats within tolerance."""
    cols = spark_df.columns
    a = spark_df.collect()
    dcols = [d[0] for d in duck_rel.description]
    b_raw = duck_rel.fetchall()
    b = [dict(zip(dcols, r)) for r in b_raw]
    assert sorted(cols) == sorted(dcols), (cols, dcols)
    ra = rows_of([r.asDict() for r in a], cols, 12)
    rb = rows_of(b, cols, 12)
    assert len(ra) == len(rb), (len(ra), len(rb))
    for x, y in zip(ra, rb):
        for u, v, c in zip(x, y, cols):
            if isinstance(u, float) and isinstance(v, float) and not (math.isinf(u) or math.isinf(v)):
                assert math.isclose(u, v, rel_tol=rel_tol, abs_tol=10 ** -digits), (c, x, y)
            else:
                assert u == v or (isinstance(u, float) and isinstance(v, (int, float)) and math.isclose(u, v)), (c, x, y)
