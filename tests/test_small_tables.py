"""Results of whole jobs over a few rows, with expected values worked out by hand.

Hospital stay 100 has heart failure and complicated diabetes, 200 heart failure, 300 and 400 nothing.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from comorbid import jobs
from comorbid.functions.rules import INDICATORS, flags_of_code
from comorbid.operators import analytics
from comorbid.sources.tables import SCHEMAS

HEART, DIABETES = "congestive_heart_failure", "diabetes_complicated"
CHF, PNEUMONIA, TUMOR = "428.0, I50.9", "486, J18.9", "162.9"

# All rows in this file are made up for the test.
PATIENTS = [  # unit stay, hospital stay, person, gender, age, hospital, unit type, year, status
    (1, 100, "A", "Male", "70", 1, "MICU", 2014, "Alive"),
    (2, 100, "A ", "Male", "70", 1, "SICU", 2014, "Expired"),
    (3, 200, "A", "Male", "> 89", 2, "MICU", 2015, "Alive"),
    (4, 300, "B", None, "", 3, "MICU", 2015, None),
    (5, None, "C", "Female", "30", 1, "MICU", 2014, "Alive"),
    (6, 400, None, "Female", "17", 2, None, 2014, "alive "),
]
DIAGNOSES = [  # id, unit stay, active, offset, path, code, priority
    (1, 1, "True", 2000, "cardiac|failure", CHF, "Primary"),
    (2, 2, "false ", 100, "cardiac|failure", CHF, None),
    (3, 2, None, 1500, "endocrine|diabetes", "250.13", "Major"),
    (4, 1, "True", 1441, "endocrine|diabetes", "250.60", "Major"),
    (5, 3, "True", None, "cardiac|failure", CHF, "Other"),
    (6, 3, "True", 5, "cardiac|rhythm", "427.31, I48.0", "Other"),
    (7, 99, "True", 5, "cardiac|failure", CHF, "Other"),
    (8, 5, "True", 5, "cardiac|failure", CHF, "Primary"),
    (9, 4, "True", 5, "cardiac|failure", "", "Primary"),
]
CHANGES = [  # sequence, operation, id, unit stay, code, time of the change
    (1, "UPDATE", 5, 3, PNEUMONIA, datetime(2014, 3, 1)),
    (2, "insert", 50, 4, TUMOR, datetime(2014, 2, 1)),
    (3, "insert", 51, 4, TUMOR, datetime(2014, 1, 15)),
    (4, "delete ", 51, None, None, datetime(2014, 4, 1)),
    (5, "merge", 52, 4, CHF, datetime(2014, 1, 1)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    rows = {
        "patient": [dict(patientunitstayid=u, patienthealthsystemstayid=s, uniquepid=p, gender=g, age=a, hospitalid=h,
                         unittype=t, hospitaldischargeyear=y, hospitaldischargestatus=d) for u, s, p, g, a, h, t, y, d in PATIENTS],
        "diagnosis": [dict(diagnosisid=i, patientunitstayid=u, activeupondischarge=a, diagnosisoffset=o, diagnosisstring=t,
                           icd9code=c, diagnosispriority=p) for i, u, a, o, t, c, p in DIAGNOSES],
        "hospital": [dict(hospitalid=1, region="South"), dict(hospitalid=2, region="South"), dict(hospitalid=3)],
        "diagnosis_changes": [dict(change_seq=n, op=op, diagnosisid=i, patientunitstayid=u, icd9code=c, changed_at=t,
                                   arrived_at=t) for n, op, i, u, c, t in CHANGES],
    }
    for name, table in rows.items():
        names = SCHEMAS[name].fieldNames()
        spark.createDataFrame([tuple(r.get(c) for c in names) for r in table], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


SETS = {  # every row of the result
    "first_diagnosis_offset": {(100, HEART, 100), (100, DIABETES, 1441), (200, HEART, None)},
    "comorbidity_cooccurrence": {(HEART, DIABETES, 1, 0.5)},
    "person_comorbidity_history": {("A", 2, (HEART, DIABETES), (HEART,)), ("B", 1, (), ())},
    "persons_with_changed_profile": {("A", 2, 2)},
    "top_comorbidity_combinations": {((), 2, 1), ((HEART,), 1, 2), ((HEART, DIABETES), 1, 3)},
    "priority_mix_by_flag": {("chf", "Primary", 2), ("chf", "unknown", 1), ("chf", "Other", 1), ("dm", "Major", 1), ("dmcx", "Major", 1)},
    "discharge_active_share": {("chf", 4, 3, 0.75), ("dm", 0, 0, None), ("dmcx", 1, 1, 1.0)},
    "hospital_profile_coverage": {(1, "South", 3, 3, 2), (2, "South", 2, 1, 1), (3, None, 1, 0, 0)},
    "char5_vs_full_diff": {(200, "cardiac_arrhythmias", 0, 1)},
    "unmatched_codes_top": {("427.3", 1, 1)},
    "classify_distinct_codes": {
        (CHF, "428.0", "428.0", ("chf",), ("chf",), 5), ("250.13", "250.1", "250.13", ("dm",), ("dm",), 1),
        ("250.60", "250.6", "250.60", ("dmcx",), ("dmcx",), 1), ("427.31, I48.0", "427.3", "427.31", (), ("arythm",), 1)},
    "approx_distinct_codes_by_hospital": {(1, 3.0), (2, 2.0)},
    "approx_top_codes": {("428.0", 4.0), ("250.1", 1.0), ("250.6", 1.0), ("427.3", 1.0)},
    "approx_comorbidity_count_quantiles": {(1, 1, 2, 2), (2, 2, 0, 1), (3, 1, 0, 0)},
    "profile_changes_from_feed": {(200, HEART, 1, 0), (300, "solid_tumor", 0, 1)},
    "stream_first_onset": {(300, "solid_tumor", datetime(2014, 1, 15))},
}


def _rows(df, where="true"):
    return [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.where(where).collect()]


@pytest.mark.parametrize("name", SETS)
def test_all_rows(spark, tables, name):
    rows = _rows(getattr(jobs, name)(spark, tables))
    assert len(rows) == len(SETS[name]) and set(rows) == SETS[name]


HEART_ROWS = {  # rows about heart failure
    "late_onset_comorbidities": {(HEART, 2, 0, 0.0)},
    "prevalence_by_year": {(2014, HEART, 1, 2, 0.5), (2015, HEART, 1, 2, 0.5)},
    "prevalence_by_age_gender": {("65-79", "Male", HEART, 1, 1, 1.0), ("90+", "Male", HEART, 1, 1, 1.0),
                                 ("unknown", "unknown", HEART, 0, 1, 0.0), ("0-17", "Female", HEART, 0, 1, 0.0)},
    "prevalence_rollup_region_hospital": {
        ("all", None, None, HEART, 2, 4), ("region", "South", None, HEART, 2, 3), ("region", None, None, HEART, 0, 1),
        ("hospital", "South", 1, HEART, 1, 1), ("hospital", "South", 2, HEART, 1, 2), ("hospital", None, 3, HEART, 0, 1)},
    "mortality_by_comorbidity": {(HEART, 2, 1, 1, 0, 0.5, 0.0)},
    "unit_type_comorbidity_mix": {("MICU", HEART, 4, 2, 0.5), ("SICU", HEART, 1, 1, 1.0), (None, HEART, 1, 0, 0.0)},
    "approx_persons_by_indicator": {(HEART, 1.0)},
}


@pytest.mark.parametrize("name", HEART_ROWS)
def test_rows_of_one_indicator(spark, tables, name):
    table = getattr(jobs, name)(spark, tables)
    rows = _rows(table, f"indicator = '{HEART}'")
    assert len(rows) == len(HEART_ROWS[name]) and set(rows) == HEART_ROWS[name]
    assert table.select("indicator").distinct().count() == 30


def test_rule_reports(spark, tables):
    flags = {r[0]: tuple(r)[1:] for r in jobs.rule_flag_yield(spark, tables).collect()}
    assert len(flags) == 41 and flags["chf"] == (4, 4, 2, 2) and flags["arythm"] == (0, 1, 0, 1)
    arms = jobs.rule_arm_hits(spark, tables).collect()
    assert len(arms) == 243 and sum(r.diagnoses for r in arms if r.flag == "chf") == 4


def test_snapshot_holds_the_profile(spark, tables):
    assert sorted(_rows(jobs.materialize_profile(spark, tables)), key=str) == sorted(_rows(jobs.comorbidity_profile(spark, tables)), key=str)


def test_hospital_ranks_keep_ties(spark):
    shares = [0.9, 0.8, 0.8, *(0.7 - i / 100 for i in range(6)), 0.5, 0.5, 0.4]
    rows = [(i, HEART, int(100 * s), 100, s) for i, s in enumerate(shares)] + [(99, HEART, 49, 49, 1.0)]
    table = spark.createDataFrame(rows, "hospitalid bigint, indicator string, stays bigint, total_stays bigint, share double")
    ranks = {r.hospitalid: r["rank"] for r in analytics.hospital_rank_by_indicator(table).collect()}
    assert ranks == {0: 1, 1: 2, 2: 2, 3: 4, 4: 5, 5: 6, 6: 7, 7: 8, 8: 9, 9: 10, 10: 10}


def test_sample_estimates_prevalence(spark, sf01):
    exact = {r.indicator: r for r in jobs.comorbidity_prevalence(spark, sf01).collect()}
    sample = jobs.sampled_prevalence(spark, sf01).collect()
    n = exact[HEART].total_stays
    assert len(sample) == 30 and abs(sample[0].sampled_stays - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1
    for r in sample:
        p = exact[r.indicator].share
        assert abs(r.share - p) <= 4 * (p * (1 - p) / (0.1 * n)) ** 0.5 + 1 / (0.1 * n)


def test_few_scans_and_nothing_left_cached(spark, tables):
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = cached().size()
    checks = jobs.validate_clinical_inputs(spark, tables)
    assert checks._jdf.queryExecution().sparkPlan().toString().count("FileScan") <= 6
    for job in (jobs.rule_flag_yield, jobs.mortality_model_auc, jobs.code_frequency):
        job(spark, tables).collect()
    assert cached().size() <= before


# ---- against plain counts over the tables of the folder sf0.01 ------------------------------

@pytest.fixture(scope="module")
def profiles(spark, sf01):
    return {r[0]: {n for n in INDICATORS if r[n]} for r in jobs.profile_per_hospital_stay(spark, sf01).collect()}


def test_association_rules_match_plain_counts(spark, sf01, profiles):
    def stays(names):
        return sum(names <= have for have in profiles.values())

    found = {(tuple(r.antecedent), r.consequent): r for r in jobs.comorbidity_association_rules(spark, sf01).collect()}
    frequent = [set(r["items"]) for r in jobs.frequent_comorbidity_sets(spark, sf01).collect()]
    expected = {(tuple(sorted(s - {y})), y): (stays(s), stays(s - {y}), stays({y})) for s in frequent if len(s) > 1 for y in s}
    expected = {rule: n for rule, n in expected.items() if 2 * n[0] >= n[1]}
    assert found.keys() == expected.keys() and expected
    for rule, (both, before, after) in expected.items():
        assert found[rule].support == pytest.approx(both / len(profiles)) and found[rule].confidence == pytest.approx(both / before)
        assert found[rule].lift == pytest.approx(both / before / (after / len(profiles)))


def test_flags_by_category_match_plain_counts(spark, sf01):
    units = {r[0] for r in jobs.scan_patient(spark, sf01).collect()} - {None}
    expected = Counter()
    for r in spark.read.parquet(f"{sf01}/diagnosis.parquet").collect():
        if r.patientunitstayid in units and r.icd9code:
            category = (r.diagnosisstring or "").split("|")[0].strip(" ").lower() or "unknown"
            expected.update((category, flag) for flag in flags_of_code(r.icd9code[:5].strip(", ")))
    assert {(r.category, r.flag): r.diagnoses for r in jobs.flag_by_diagnosis_category(spark, sf01).collect()} == expected


def test_lag_quantiles_are_close_in_rank(spark, sf01):
    lags = defaultdict(list)
    for r in jobs.ingest_change_feed(spark, sf01).selectExpr("date(changed_at) as day", "(unix_micros(arrived_at) - unix_micros(changed_at)) / 1e6 as lag").collect():
        lags[r.day].append(r.lag)
    rows = jobs.approx_arrival_lag_quantiles(spark, sf01).collect()
    assert {r.day for r in rows} == lags.keys()
    for r in rows:
        day = sorted(lags[r.day])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = bisect_left(day, value - 1e-6), bisect_right(day, value + 1e-6)
            assert low < high and low - 1 <= (q + 0.01) * len(day) and high + 1 >= (q - 0.01) * len(day)


def test_risks_follow_the_model(spark, sf01, profiles):
    terms = {r.term: r.coefficient for r in jobs.mortality_model(spark, sf01).collect()}
    rows = jobs.mortality_risk_scores(spark, sf01).collect()
    assert {r[0] for r in rows} == profiles.keys()
    for r in rows:
        score = terms["intercept"] + sum(terms[n] for n in profiles[r[0]])
        assert r.risk == pytest.approx(1 / (1 + np.exp(-score)), rel=1e-6)


def test_clusters_are_tighter_than_one(spark, sf01, profiles):
    clusters = {r[0]: r.cluster for r in jobs.comorbidity_clusters(spark, sf01).collect()}
    assert clusters.keys() == profiles.keys() and set(clusters.values()) == set(range(8))
    points = np.array([[n in profiles[s] for n in INDICATORS] for s in clusters], float)
    names = np.array(list(clusters.values()))
    centres = np.array([points[names == c].mean(axis=0) for c in range(8)])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    # Everybody is in the nearest cluster, but for the few that the last step moved.
    assert (distances.argmin(axis=1) == names).mean() > 0.98
    assert distances.min(axis=1).sum() < 0.7 * ((points - points.mean(axis=0)) ** 2).sum()


def test_watermarked_counts_are_those_of_closed_hours(spark, sf01):
    """One batch sees the whole feed, so no change is late and the last hours stay open."""
    every = {tuple(r)[:2]: r.changes for r in jobs.stream_hourly_change_counts(spark, sf01).collect()}
    closed = {tuple(r)[:2]: r.changes for r in jobs.stream_watermarked_counts(spark, sf01).collect()}
    assert closed.items() <= every.items()
    latest = max(hour for hour, _ in every)
    assert {k for k in every if k[0] < latest - timedelta(hours=3)} <= closed.keys()
