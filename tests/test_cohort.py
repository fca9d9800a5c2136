"""Deaths matched with survivors, on tables and on one group that fills many parts."""

from collections import Counter

import pytest

from comorbid import jobs
from comorbid.operators import cohort
from comorbid.operators.profile import STAY


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_as_many_pairs_as_possible(spark, data_root, name):
    folder = f"{data_root}/{name}"
    stays = cohort.comparable_stays(jobs._patient_all(spark, folder), jobs.profile_per_hospital_stay(spark, folder)).collect()
    group = {r[STAY]: (r.profile, tuple(map(tuple, r.people))) for r in stays}
    died = {r[STAY] for r in stays if r.died}
    pairs = [tuple(r) for r in jobs.match_deaths_to_survivors(spark, folder).collect()]
    controls = [b for _, b in pairs if b is not None]
    assert sorted(a for a, _ in pairs) == sorted(died) and len(set(controls)) == len(controls)
    assert all(group[a] == group[b] and b not in died for a, b in pairs if b is not None)
    sizes = {outcome: Counter(group[s] for s in group if (s in died) == outcome) for outcome in (True, False)}
    assert len(controls) == sum(min(n, sizes[False][g]) for g, n in sizes[True].items()) > 0


def test_numbers_have_no_gaps(spark):
    stays = spark.range(5000).selectExpr(f"id as {STAY}", "0 as profile", "array(1) as people", "int(id % 3 = 0) as died")
    rows = cohort.numbered(stays).collect()
    for died in (0, 1):
        numbers = sorted(r.number for r in rows if r.died == died)
        assert numbers == list(range(1, len(numbers) + 1))
