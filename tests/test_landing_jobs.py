"""The jobs over a landing folder against their SQL statements, run in DuckDB on the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from sightline.plans import ingest_jobs, landing_jobs
ORDERED = {"explorer_slice"}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _duck(folder, query):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("observations", "taxa", "observers", "ingest_marks", "obs_pages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return [tuple(_norm(v) for v in r) for r in con.execute(query).fetchall()]


def test_quality_report_has_every_check(spark, data_dir):
    rows = ingest_jobs.quality_report(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len(rows) == 31
    assert all(r.passed == (r.failures == 0) for r in rows)


def test_approx_counts_within_bound(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    approx = {r.user_id: r.approx_observations for r in landing_jobs.approx_total_observations_by_user(spark, folder).collect()}
    exact = dict(_duck(folder, "SELECT user_id, COUNT(DISTINCT observation_id) FROM observations WHERE user_id IS NOT NULL GROUP BY 1"))
    assert set(approx) == set(exact)
    for user, n in exact.items():
        assert abs(approx[user] - n) <= (1 if n < 10 else 0.1 * n)
