"""Queries for clinical studies against plain counts over the same rows."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from comorbid import jobs
from comorbid.functions.rules import INDICATORS
from comorbid.operators import onset
from comorbid.operators.approx import HOSPITAL_TRAITS
from comorbid.operators.profile import STAY


@pytest.fixture(scope="module")
def profiles(spark, sf01):
    return {r[STAY]: [n for n in INDICATORS if r[n]] for r in jobs.profile_per_hospital_stay(spark, sf01).collect()}


def test_persons_in_any_group_of_hospitals(spark, sf01, profiles):
    hospitals = {r.hospitalid: r for r in spark.read.parquet(f"{sf01}/hospital.parquet").collect()}
    exact = defaultdict(set)
    for r in spark.read.parquet(f"{sf01}/patient.parquet").collect():
        for n in range(4):
            for subset in combinations(HOSPITAL_TRAITS, n):
                group = tuple(hospitals[r.hospitalid][t] if t in subset else None for t in HOSPITAL_TRAITS)
                for indicator in profiles.get(r[STAY], ()):
                    if r.uniquepid is not None:
                        exact[(subset, *group, indicator)].add(r.uniquepid.strip(" "))
    found = {(tuple(r.grouped_by), *r[1:5]): r.approx_persons for r in jobs.study_feasibility_counts(spark, sf01).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(persons)) <= 0.05 * len(persons) for k, persons in exact.items())


def test_onset_sequences_match_plain_counts(spark, sf01, profiles):
    patient = jobs._patient(spark, sf01, "hospitaladmitoffset")
    starts = defaultdict(list)
    for r in onset.onset_times(patient, jobs._diagnosis(spark, sf01, "diagnosisoffset"), jobs.profile_per_hospital_stay(spark, sf01)).collect():
        starts[r[STAY]].append((r["at"], r.indicator))
    counts = Counter()
    for steps in starts.values():
        steps.sort()
        for n in range(2, len(steps) + 1):
            for chosen in combinations(steps, n):
                if all(a[0] < b[0] for a, b in zip(chosen, chosen[1:])):
                    counts[tuple(i for _, i in chosen)] += 1
    expected = {(s, n) for s, n in counts.items() if 1000 * n >= 2 * len(profiles)}
    found = jobs.comorbidity_onset_sequences(spark, sf01).collect()
    assert {(tuple(r.sequence), r.stays) for r in found} == expected and expected
    assert all(r.support == r.stays / len(profiles) for r in found)


def test_expected_deaths_add_up(spark, sf01):
    rows = jobs.hospital_mortality_ratio(spark, sf01).collect()
    assert sum(r.deaths for r in rows) == pytest.approx(sum(r.expected_deaths for r in rows), rel=0.01)
    assert all(r.ratio == pytest.approx(r.deaths / r.expected_deaths) for r in rows)
