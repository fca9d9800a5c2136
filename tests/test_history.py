"""Past states of the diagnosis table and of the profile built on it."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from comorbid import jobs
from comorbid.operators.history import comorbidity_periods
from comorbid.operators.profile import STAY, indicators_long, profile_per_hospital_stay
from comorbid.sources.tables import CHANGES_SCHEMA, DIAGNOSIS_SCHEMA
from conftest import PATIENT_DDL


def _valid_at(rows, moment):
    if moment is None:
        return rows.where("valid_to is null")
    return rows.where((F.coalesce("valid_from", F.lit(datetime.min)) <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


@pytest.mark.parametrize("moment", [datetime(2013, 1, 1), datetime(2014, 9, 9), datetime(2015, 6, 1, 12), None])
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_periods_give_the_profile_of_any_time(spark, data_root, name, moment):
    folder = f"{data_root}/{name}"
    versions = _valid_at(jobs.diagnosis_version_history(spark, folder), moment)
    per_stay = profile_per_hospital_stay(jobs.scan_patient(spark, folder), versions)
    expected = indicators_long(per_stay, STAY).where("value = 1").select(STAY, "indicator").collect()
    found = _valid_at(jobs.comorbidity_periods(spark, folder), moment).select(STAY, "indicator").collect()
    assert sorted(found) == sorted(expected) and len(expected) > 100


def test_open_versions_are_the_current_table(spark, sf01):
    current = jobs.apply_diagnosis_changes(spark, sf01)
    open_ = jobs.diagnosis_version_history(spark, sf01).where("valid_to is null").select(*current.columns)
    assert open_.exceptAll(current).isEmpty() and current.exceptAll(open_).isEmpty()


def test_periods_neither_overlap_nor_touch(spark):
    """A made-up stay: heart failure is recoded, deleted and returns; mild diabetes gives way to severe."""
    day = [datetime(2014, 1, d) for d in range(1, 10)]
    base = [(1, 7, None, 0, "", "428.0", None), (2, 7, None, 0, "", "250.13", None)]
    feed = [(1, "update", 1, "428.1", 2), (2, "insert", 3, "428.0", 3), (3, "delete", 1, None, 4), (4, "delete", 3, None, 5),
            (5, "insert", 4, "428.0", 7), (6, "insert", 5, "250.60", 3), (7, "delete", 5, None, 6), (8, "update", 4, "486", 7)]
    changes = [(n, op, i, 7 if code else None, None, 0, "", code, None, day[d], day[8 - n % 3]) for n, op, i, code, d in feed]
    rows = comorbidity_periods(spark.createDataFrame([(7, 70, "A")], PATIENT_DDL), spark.createDataFrame(base, DIAGNOSIS_SCHEMA),
                               spark.createDataFrame(changes, CHANGES_SCHEMA)).collect()
    assert {tuple(r)[1:] for r in rows} == {
        ("congestive_heart_failure", 1, None, day[5]), ("diabetes_uncomplicated", 1, None, day[3]),
        ("diabetes_complicated", 1, day[3], day[6]), ("diabetes_uncomplicated", 2, day[6], None)}
