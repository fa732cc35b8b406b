"""Shared fixtures: one local Spark session, DuckDB views over the test tables, and
a frame comparison that tolerates float rounding and row order."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from mergescope.session import build_session

TABLES = ["pull_request", "pr_commit_details", "pr_commits", "pr_task_type", "repository", "user_profile",
          "pr_reviews", "pr_timeline", "related_issue", "pr_comments", "pr_review_comments_v2"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="mergescope-test-ckpt-")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bool,)):
        return int(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str):
    """Spark result equals the SQL result: same columns, same rows up to order and 1e-6."""
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = rows_of([dict(zip(names, r)) for r in res.fetchall()], cols)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs: spark {g} vs sql {w}"
