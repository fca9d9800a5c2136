"""Hand-derived code and stay cases, in both code readings."""

import pytest
from pyspark.sql import functions as F

from comorbid.functions.rules import INDICATORS
from comorbid.operators import profile as P
from conftest import DIAGNOSIS_DDL, PATIENT_DDL

# All patient and diagnosis rows in this file are made up for the test.
# raw code, indicators set with five-character codes, indicators set with full codes
GOLDEN_CODES = [
    ("428.0, I50.9", {"congestive_heart_failure"}, {"congestive_heart_failure"}),
    ("428.22", {"congestive_heart_failure"}, {"congestive_heart_failure"}),
    ("428", set(), set()),
    (" 428.0", set(), {"congestive_heart_failure"}),
    ("398.91", set(), {"congestive_heart_failure"}),
    ("427.31, I48.0", set(), {"cardiac_arrhythmias"}),
    ("426.54", {"cardiac_arrhythmias"}, set()),
    ("401.9, I10", {"hypertension"}, {"hypertension"}),
    ("402.91", set(), {"congestive_heart_failure", "hypertension"}),
    ("403.91", set(), {"hypertension", "renal_failure"}),
    ("404.93", set(), {"congestive_heart_failure", "hypertension", "renal_failure"}),
    ("333.71", {"other_neurological"}, {"other_neurological"}),
    ("333.85", set(), {"other_neurological"}),
    ("496, J44.9", {"chronic_pulmonary"}, {"chronic_pulmonary"}),
    ("250.00", set(), {"diabetes_uncomplicated"}),
    ("250.13", {"diabetes_uncomplicated"}, {"diabetes_uncomplicated"}),
    ("250.40", set(), {"diabetes_complicated"}),
    ("250.60", {"diabetes_complicated"}, {"diabetes_complicated"}),
    ("V4511", {"renal_failure"}, {"renal_failure"}),
    ("V45.11", set(), {"renal_failure"}),
    ("531.41", set(), {"peptic_ulcer"}),
    ("042, B20", {"aids"}, {"aids"}),
    ("42", set(), set()),
    ("197.0", {"metastatic_cancer"}, {"metastatic_cancer"}),
    ("162.9", {"solid_tumor"}, {"solid_tumor"}),
    ("278.02", {"obesity"}, set()),
    ("305.00", set(), {"alcohol_abuse"}),
    ("486, J18.9", set(), set()),
    ("I50.9", set(), set()),
    (", ", set(), set()),
]


def _set_indicators(row):
    return {n for n in INDICATORS if row[n] == 1}


@pytest.mark.parametrize("mode", ["char5", "full"])
def test_golden_codes(spark, mode):
    patient = spark.createDataFrame(
        [(i, 1000 + i, f"p{i}") for i in range(len(GOLDEN_CODES))], PATIENT_DDL)
    diagnosis = spark.createDataFrame(
        [(i, i, code) for i, (code, _, _) in enumerate(GOLDEN_CODES)], DIAGNOSIS_DDL)
    rows = {r["patienthealthsystemstayid"]: r
            for r in P.comorbidity_profile(patient, diagnosis, mode).collect()}
    for i, (code, char5, full) in enumerate(GOLDEN_CODES):
        expected = char5 if mode == "char5" else full
        assert _set_indicators(rows[1000 + i]) == expected, (mode, code)


def test_normalised_forms(spark):
    df = spark.createDataFrame(
        [(1, 1, " 428.0"), (2, 1, "496, J44.9"), (3, 1, ", "), (4, 1, "V45.11, Z99.2"),
         (5, 1, "428.0;I50.9"), (6, 1, "v45.11"), (7, 1, ""), (8, 1, None)], DIAGNOSIS_DDL)
    c5 = {r["diagnosisid"]: r["code"] for r in P.normalize_codes(df, "char5").collect()}
    full = {r["diagnosisid"]: r["code"] for r in P.normalize_codes(df, "full").collect()}
    assert c5 == {1: "428.", 2: "496", 3: "", 4: "V45.1", 5: "428.0", 6: "v45.1"}
    assert full == {1: "428.0", 2: "496", 3: "", 4: "V4511", 5: "428.0;I50.9", 6: "v45.11"}


# unit stay, hospital stay, person, codes, indicators expected
GOLDEN_STAYS = [
    (1, 100, "p1", ["250.13"], {"diabetes_complicated"}),
    (2, 100, "p1", ["250.60", "250.60"], {"diabetes_complicated"}),
    (3, 101, "p1", ["250.13"], {"diabetes_uncomplicated"}),
    (4, 102, "p2", ["162.9", "197.0"], {"metastatic_cancer"}),
    (5, 103, "p3", ["", None], set()),
    (6, 104, "p4", [], set()),
    (7, 105, "p5", ["162.9", "401.9, I10"], {"hypertension", "solid_tumor"}),
    (8, None, "p6", ["428.0"], set()),
]


def _golden_tables(spark):
    patient = spark.createDataFrame([(u, h, p) for u, h, p, _, _ in GOLDEN_STAYS], PATIENT_DDL)
    rows, did = [], 0
    for u, _, _, codes, _ in GOLDEN_STAYS:
        for c in codes:
            did += 1
            rows.append((did, u, c))
    rows.append((999, 99, "428.0"))  # orphan: its unit stay is not in patient
    return patient, spark.createDataFrame(rows, DIAGNOSIS_DDL)


@pytest.mark.parametrize("mode", ["char5", "full"])
def test_golden_stays(spark, mode):
    patient, diagnosis = _golden_tables(spark)
    out = P.comorbidity_profile(patient, diagnosis, mode).collect()
    assert len(out) == len(GOLDEN_STAYS)
    assert [r["patienthealthsystemstayid"] for r in out][-1] is None  # NULL key sorts last
    keys = [r["patienthealthsystemstayid"] for r in out if r["patienthealthsystemstayid"] is not None]
    assert keys == sorted(keys)
    by_stay = {}
    for r in out:
        by_stay.setdefault(r["patienthealthsystemstayid"], []).append(_set_indicators(r))
    for _, h, _, _, expected in GOLDEN_STAYS:
        assert expected in by_stay[h]
    assert by_stay[100] == [{"diabetes_complicated"}, {"diabetes_complicated"}]


def test_repeated_diagnoses_change_nothing(spark):
    patient, diagnosis = _golden_tables(spark)
    once = P.comorbidity_profile(patient, diagnosis).collect()
    twice = P.comorbidity_profile(patient, diagnosis.unionByName(diagnosis)).collect()
    assert sorted(map(tuple, once), key=repr) == sorted(map(tuple, twice), key=repr)


def test_rejects_numeric_code_column(spark):
    patient = spark.createDataFrame([(1, 1, "p")], PATIENT_DDL)
    diagnosis = spark.createDataFrame([(1, 1, 428.0)], "diagnosisid bigint, patientunitstayid bigint, icd9code double")
    with pytest.raises(ValueError):
        P.comorbidity_profile(patient, diagnosis)


def test_mild_never_with_severe(spark, sf01):
    from comorbid import jobs

    df = jobs.comorbidity_profile(spark, sf01)
    bad = df.where(((F.col("diabetes_uncomplicated") == 1) & (F.col("diabetes_complicated") == 1))
                   | ((F.col("solid_tumor") == 1) & (F.col("metastatic_cancer") == 1))).count()
    assert bad == 0
    assert df.count() == spark.read.parquet(f"{sf01}/patient.parquet").count()
