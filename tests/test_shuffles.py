"""Jobs over whole tables shuffle each row once and only the columns they need."""

import random

import pytest

from comorbid.operators import changes as C
from comorbid.operators import history, quality
from comorbid.operators.profile import UNIT
from comorbid.plans import store
from comorbid.sources.tables import CHANGES_SCHEMA, DIAGNOSIS_SCHEMA
from comorbid.streaming import feed
from conftest import PATIENT_DDL


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _by_id(df):
    return _plan(df).count("Exchange hashpartitioning(diagnosisid")


@pytest.fixture(scope="module")
def tables(spark):
    """Rows made up for the test."""
    diagnosis = [(n // 2, n // 4, None, 0, "", "428.0", None) for n in range(40)]
    return (spark.createDataFrame([(n, n // 2, "A") for n in range(10)], PATIENT_DDL), spark.createDataFrame(diagnosis, DIAGNOSIS_SCHEMA),
            spark.createDataFrame([], CHANGES_SCHEMA))


def test_distinct_rows_are_found_after_the_shuffle(spark, tables):
    assert _by_id(quality.dedup_diagnoses(tables[1])) and quality.dedup_diagnoses(tables[1]).count() == 20


def test_repeated_rows_are_counted_after_the_shuffle(spark, tables):
    found = quality.validate_clinical_inputs(*tables[:2])
    assert _by_id(found) and {r.check: r.bad_rows for r in found.collect()}["diagnosis_repeated_row"] == 20


def test_changes_and_diagnoses_meet_in_one_shuffle(spark, tables):
    assert _plan(C.apply_diagnosis_changes(*tables[1:])).count("Exchange") == 1


def test_versions_need_one_shuffle(spark, tables):
    assert _plan(history.diagnosis_version_history(*tables[1:])).count("Exchange") == 1


def test_periods_read_the_versions_once(spark, tables):
    assert _by_id(history.comorbidity_periods(*tables)) == 1


def test_maintained_table_is_read_with_one_shuffle(spark, tables, scratch):
    feed.init_maintained_diagnosis(tables[1], f"{scratch}/table")
    assert _plan(feed.read_maintained_diagnosis(spark, f"{scratch}/table")).count("Exchange") == 1
    assert "diagnosisstring" not in _plan(feed.read_maintained_diagnosis(spark, f"{scratch}/table", None, (UNIT, "icd9code")))


def test_refresh_pools_diagnoses_before_choosing_stays(spark, tables, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(store, "write_version", lambda df, *_: written.append(df))
    store.refresh_profile_for_units(*tables[:2], tables[0].select(UNIT).limit(1), scratch, 1)
    assert written[0]._jdf.queryExecution().optimizedPlan().toString().count("Join LeftSemi, (patientunitstayid") == 0
