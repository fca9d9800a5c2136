"""Approximate and sampled summaries for very large inputs.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and quantiles use
Greenwald-Khanna summaries (``percentile_approx``); both merge map-side, so a group that
holds a large share of all rows costs one small sketch per partition, not one huge task.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comorbid.functions.classify import indicator_count, indicator_names, indicator_names_from_mask
from comorbid.functions.rules import INDICATORS
from comorbid.operators.analytics import comorbidity_prevalence, person_stays, stays_by
from comorbid.operators.changes import lag_micros, utc_day
from comorbid.operators.profile import PERSON, STAY, UNIT, code_dictionary, profile_per_hospital_stay
from comorbid.operators.quality import linked_code_counts
from comorbid.operators.sizing import broadcast_if_small

# Relative standard deviation of the distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# Base-2 logarithm of the registers of stored sketches (relative standard deviation about 0.8%).
SKETCH_LOG_SIZE = 14
# What hospitals are grouped by.
HOSPITAL_TRAITS = ("numbedscategory", "region", "teachingstatus")
# Accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_codes_by_hospital(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    dictionary = broadcast_if_small(code_dictionary(diagnosis, "char5"))
    usable = diagnosis.where(F.col("icd9code") != "").where(F.col(UNIT).isNotNull())
    per_unit = usable.select(UNIT, "icd9code").distinct()
    linked = (per_unit.join(patient.select(UNIT, "hospitalid"), UNIT)
              .join(dictionary, "icd9code"))
    return linked.groupBy("hospitalid").agg(
        F.approx_count_distinct("code", DISTINCT_RSD).cast("double").alias("approx_codes"))


def approx_top_codes(patient: DataFrame, diagnosis: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Codes making up at least ``min_share`` of linked diagnoses, with their counts.

    Counts per code are exact (a map-side combined aggregate over the code vocabulary);
    the total is a scalar subquery over the same aggregate.
    """
    dictionary = broadcast_if_small(code_dictionary(diagnosis, "char5"))
    counts = (linked_code_counts(patient, diagnosis).join(dictionary, "icd9code")
              .groupBy("code").agg(F.sum("n").alias("approx_diagnoses")))
    total = counts.agg(F.sum("approx_diagnoses")).scalar()
    return counts.where(F.col("approx_diagnoses") >= total * F.lit(min_share)).select(
        "code", F.col("approx_diagnoses").cast("double"))


def approx_comorbidity_count_quantiles(patient: DataFrame, per_stay: DataFrame) -> DataFrame:
    stays = stays_by(patient, per_stay, "hospitalid").select(
        "hospitalid", indicator_count().alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = stays.groupBy("hospitalid").agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
    return agg.select("hospitalid", "stays", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"))


def approx_persons_by_indicator(patient: DataFrame, per_stay: DataFrame) -> DataFrame:
    """Distinct persons ever having each indicator, from one sketch per indicator.

    Each (person, stay) pair is expanded once per indicator the stay has, so every group
    of the aggregate carries a single HyperLogLog sketch.
    """
    pairs = person_stays(patient, per_stay)
    hits = pairs.select(PERSON, F.explode(indicator_names_from_mask(F.col("indicator_mask")))
                        .alias("indicator"))
    agg = hits.groupBy("indicator").agg(
        F.approx_count_distinct(PERSON, DISTINCT_RSD).cast("double").alias("approx_persons"))
    names = per_stay.sparkSession.createDataFrame([(n,) for n in INDICATORS], "indicator string")
    return names.join(agg, "indicator", "left").select(
        "indicator", F.coalesce(F.col("approx_persons"), F.lit(0.0)).alias("approx_persons"))


def sampled_prevalence(patient: DataFrame, diagnosis: DataFrame, fraction: float = 0.1,
                       seed: int = 17) -> DataFrame:
    """Prevalence estimated from a Bernoulli sample of hospital stays.

    Stays are drawn by a hash of their id, so all rows of a stay are in or out together and only
    diagnoses of sampled stays are classified and pooled.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), STAY), F.lit(1 << 32)) / F.lit(float(1 << 32))
    sampled = patient.where(F.col(STAY).isNotNull() & (draw < fraction))
    theirs = diagnosis.join(sampled.select(UNIT), UNIT, "left_semi")
    table = comorbidity_prevalence(profile_per_hospital_stay(sampled, theirs))
    return table.select("indicator", F.col("total_stays").alias("sampled_stays"), "share")


def approx_arrival_lag_quantiles(valid_changes: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of arrival lag (seconds) per UTC day of the change."""
    lag = (lag_micros() / F.lit(1e6)).alias("lag")
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = (valid_changes.select(utc_day(F.col("changed_at")).alias("day"), lag)
           .groupBy("day").agg(q.alias("q")))
    return agg.select("day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def person_sketches(patient: DataFrame, per_stay: DataFrame) -> DataFrame:
    """One mergeable sketch of the persons with each comorbidity at each hospital."""
    persons = patient.select(STAY, "hospitalid", F.btrim(F.col(PERSON), F.lit(" ")).alias("person")).where("person is not null")
    return (persons.join(per_stay.select(STAY, F.explode(indicator_names()).alias("indicator")), STAY)
            .groupBy("hospitalid", "indicator").agg(F.hll_sketch_agg("person", SKETCH_LOG_SIZE).alias("persons")))


def study_feasibility_counts(sketches: DataFrame, hospital: DataFrame) -> DataFrame:
    """Estimated persons with each comorbidity in every group of hospitals, from ``person_sketches`` alone.

    Hospitals are grouped by every subset of their traits, null being a value of its own.  Sketches
    are merged, so someone seen at several hospitals of a group is one person.
    """
    subsets = [s for n in range(len(HOSPITAL_TRAITS) + 1) for s in combinations(HOSPITAL_TRAITS, n)]
    kinds = {f.name: f.dataType for f in hospital.schema.fields}
    groups = F.inline(F.array(*(F.struct(
        F.array(*map(F.lit, s)).cast("array<string>").alias("grouped_by"),
        *((F.col(f"h.{t}") if t in s else F.lit(None).cast(kinds[t])).alias(t) for t in HOSPITAL_TRAITS)) for s in subsets)))
    placed = sketches.join(hospital.select("hospitalid", F.struct(*HOSPITAL_TRAITS).alias("h")), "hospitalid", "left")
    keys = ["grouped_by", *HOSPITAL_TRAITS, "indicator"]
    merged = placed.select("indicator", "persons", groups).groupBy(*keys).agg(F.hll_union_agg("persons").alias("persons"))
    return merged.select(*keys, F.hll_sketch_estimate("persons").cast("double").alias("approx_persons"))
