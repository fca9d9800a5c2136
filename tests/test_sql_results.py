"""Queries against their SQL statements, run by DuckDB over the same Parquet tables."""

import datetime
import math

import duckdb
import pandas as pd
import pytest

from comorbid import jobs
from comorbid.functions.sqltext import render
from comorbid.operators import analytics, changes, profile

C5, FULL = "char5", "full"
PER_STAY = render(profile.PROFILE_PER_HOSPITAL_STAY_SQL, C5)
POINTS = " + ".join(f"{n} * ({points})" for n, points in analytics.DEATH_POINTS.items())
TABLES = ("patient", "diagnosis", "hospital", "diagnosis_changes")


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


def test_profile_order(spark, sf01):
    keys = [r[0] for r in jobs.comorbidity_profile(spark, sf01)
            .select("patienthealthsystemstayid").collect()]
    nulls = [k for k in keys if k is None]
    non_null = [k for k in keys if k is not None]
    assert non_null == sorted(non_null)
    assert keys[len(non_null):] == nulls
