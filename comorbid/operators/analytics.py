"""Analyses of comorbidity profiles: prevalence, co-occurrence, mortality, persons, ranks.

Most analyses start from the per-hospital-stay profile (one row per distinct non-NULL
hospital stay, 30 indicator columns) and attach patient attributes through distinct
(hospital stay, attribute) pairs, so that a hospital stay counts once per group even when
several of its unit stays carry the attribute.

Aggregations are written so that Spark combines map-side before the shuffle: indicator
counts are 30 ``sum`` aggregates per group, unpivoted only after the aggregate; per-person
"ever" and "always" sets are ``bit_or`` / ``bit_and`` of a 30-bit indicator mask.  Nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comorbid.functions.classify import (
    indicator_columns_from_mask,
    indicator_count,
    indicator_mask_from_columns,
    indicator_names,
    indicator_names_from_mask,
)
from comorbid.functions.rules import INDICATORS
from comorbid.operators.profile import MASK, PERSON, STAY, indicators_long
from comorbid.operators.sizing import broadcast_if_small

IND_MASK = "indicator_mask"


def share(num, den) -> F.Column:
    """num / den as a double, NULL when den is 0."""
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def _indicator_sums() -> list:
    return [F.coalesce(F.sum(F.col(n)), F.lit(0)).cast("bigint").alias(n) for n in INDICATORS]


def prevalence_table(stays: DataFrame, keys: list[str], with_share: bool = True) -> DataFrame:
    """Per group of ``keys``: for each indicator, stays with it and all stays.

    ``stays`` has one row per (hospital stay, group) and the 30 indicator columns.
    """
    agg = stays.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_stays"), *_indicator_sums())
    long = indicators_long(agg, *keys, "total_stays", value="stays")
    cols = [*keys, "indicator", F.col("stays").cast("bigint").alias("stays"),
            F.col("total_stays").cast("bigint").alias("total_stays")]
    if with_share:
        cols.append(share("stays", "total_stays").alias("share"))
    return long.select(*cols)


def stays_by(patient: DataFrame, per_stay: DataFrame, *attrs) -> DataFrame:
    """Distinct (hospital stay, attributes) pairs from patient rows, with the profile."""
    pairs = patient.select(STAY, *attrs).where(F.col(STAY).isNotNull()).distinct()
    return pairs.join(per_stay, STAY, "inner")


def comorbidity_prevalence(per_stay: DataFrame) -> DataFrame:
    """Share of hospital stays with each indicator; all 30 rows even for no stays."""
    agg = per_stay.agg(F.count(F.lit(1)).alias("total_stays"), *_indicator_sums())
    long = indicators_long(agg, "total_stays", value="stays")
    return long.select("indicator", F.col("stays").cast("bigint").alias("stays"),
                       F.col("total_stays").cast("bigint").alias("total_stays"),
                       share("stays", "total_stays").alias("share"))


def prevalence_by_hospital(patient: DataFrame, per_stay: DataFrame) -> DataFrame:
    return prevalence_table(stays_by(patient, per_stay, "hospitalid"), ["hospitalid"])


def prevalence_by_year(patient: DataFrame, per_stay: DataFrame) -> DataFrame:
    return prevalence_table(stays_by(patient, per_stay, "hospitaldischargeyear"),
                            ["hospitaldischargeyear"])


def age_band(age) -> F.Column:
    """'0-17', '18-44', '45-64', '65-79', '80-89', '90+' or 'unknown' from age text."""
    t = F.btrim(age, F.lit(" "))
    n = t.try_cast("bigint")
    digits = t.rlike("^[0-9]+$")
    return (F.when(t == "> 89", "90+")
            .when(digits & n.isNull(), "90+")
            .when(digits & (n < 18), "0-17")
            .when(digits & (n < 45), "18-44")
            .when(digits & (n < 65), "45-64")
            .when(digits & (n < 80), "65-79")
            .when(digits & (n < 90), "80-89")
            .when(digits, "90+")
            .otherwise("unknown"))


def gender_group(gender) -> F.Column:
    t = F.btrim(gender, F.lit(" "))
    return F.when(t.isNull() | (t == ""), "unknown").otherwise(t)


def prevalence_by_age_gender(patient: DataFrame, per_stay: DataFrame) -> DataFrame:
    bands = patient.select(STAY, age_band(F.col("age")).alias("age_band"),
                           gender_group(F.col("gender")).alias("gender"))
    return prevalence_table(stays_by(bands, per_stay, "age_band", "gender"),
                            ["age_band", "gender"])


def prevalence_rollup_region_hospital(patient: DataFrame, hospital: DataFrame,
                                      per_stay: DataFrame) -> DataFrame:
    """Prevalence at three levels: per (region, hospital), per region, and over all.

    A hospital stay is de-duplicated at each level, so a stay seen at two hospitals of one
    region counts once for that region.  The hospital table is a small dimension and is
    broadcast after a size check.
    """
    regions = broadcast_if_small(hospital.select("hospitalid", "region"))
    pairs = (patient.select(STAY, "hospitalid").where(F.col(STAY).isNotNull()).distinct()
             .join(regions, "hospitalid", "left"))
    hosp = prevalence_table(pairs.join(per_stay, STAY), ["region", "hospitalid"], False)
    reg = prevalence_table(pairs.select(STAY, "region").distinct().join(per_stay, STAY),
                           ["region"], False)
    whole = prevalence_table(per_stay.withColumn("_all", F.lit(1)), ["_all"], False)
    cols = ["level", "region", "hospitalid", "indicator", "stays", "total_stays"]
    return (hosp.withColumn("level", F.lit("hospital")).select(*cols)
            .unionByName(reg.withColumn("level", F.lit("region"))
                         .withColumn("hospitalid", F.lit(None).cast("bigint")).select(*cols))
            .unionByName(whole.withColumn("level", F.lit("all"))
                         .withColumn("region", F.lit(None).cast("string"))
                         .withColumn("hospitalid", F.lit(None).cast("bigint")).select(*cols)))


# Points of each comorbidity in the van Walraven score for in-hospital death; others have none.
DEATH_POINTS = {
    "metastatic_cancer": 12, "liver_disease": 11, "lymphoma": 9, "congestive_heart_failure": 7, "paralysis": 7,
    "other_neurological": 6, "weight_loss": 6, "cardiac_arrhythmias": 5, "renal_failure": 5, "fluid_electrolyte": 5,
    "pulmonary_circulation": 4, "solid_tumor": 4, "chronic_pulmonary": 3, "coagulopathy": 3, "peripheral_vascular": 2,
    "valvular_disease": -1, "blood_loss_anemia": -2, "deficiency_anemias": -2, "depression": -3, "obesity": -4, "drug_abuse": -7,
}


def weighted_comorbidity_score(per_stay: DataFrame) -> DataFrame:
    """Sum of ``DEATH_POINTS`` over the comorbidities of each hospital stay."""
    points = sum((F.col(name) * n for name, n in DEATH_POINTS.items()), F.lit(0))
    return per_stay.select(STAY, points.cast("int").alias("score"))


def comorbidity_count_distribution(per_stay: DataFrame) -> DataFrame:
    return (per_stay.select(indicator_count().alias("indicators"))
            .groupBy("indicators").agg(F.count(F.lit(1)).alias("stays")))


def comorbidity_cooccurrence(per_stay: DataFrame) -> DataFrame:
    """Pairs of indicators set in the same hospital stay, with counts and Jaccard index.

    Each stay is expanded once per indicator it has (at most 30 rows, never all pairs);
    a 30-sum aggregate per indicator then gives the co-occurrence matrix.
    """
    by_a = per_stay.select(
        F.explode(indicator_names()).alias("indicator_a"), *[F.col(n) for n in INDICATORS]
    )
    agg = by_a.groupBy("indicator_a").agg(F.count(F.lit(1)).alias("stays_a"), *_indicator_sums())
    long = indicators_long(agg, "indicator_a", "stays_a", value="stays").withColumnRenamed(
        "indicator", "indicator_b")
    singles = long.where(F.col("indicator_a") == F.col("indicator_b")).select(
        F.col("indicator_b"), F.col("stays").alias("stays_b"))
    pairs = long.where((F.col("indicator_a") < F.col("indicator_b")) & (F.col("stays") > 0))
    return (pairs.join(singles, "indicator_b")
            .select("indicator_a", "indicator_b", F.col("stays").cast("bigint").alias("stays"),
                    (F.col("stays") / (F.col("stays_a") + F.col("stays_b") - F.col("stays")))
                    .alias("jaccard")))


def top_comorbidity_combinations(per_stay: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most common exact indicator sets; ties by the joined names ascending.

    The ranking is a distributed top-k (each partition keeps its best ``k``); only the
    final ``k`` rows are numbered.
    """
    counts = (per_stay.select(indicator_names().alias("combination"))
              .groupBy("combination").agg(F.count(F.lit(1)).alias("stays"))
              .withColumn("_names", F.array_join("combination", ",")))
    top = counts.orderBy(F.col("stays").desc(), F.col("_names").asc()).limit(k)
    w = Window.orderBy(F.col("stays").desc(), F.col("_names").asc())
    return top.select("combination", "stays", F.row_number().over(w).cast("int").alias("rank"))


def stay_outcomes(patient: DataFrame) -> DataFrame:
    """Per non-NULL hospital stay: died (1), survived (0) or unknown (NULL).

    Died when any of its patient rows says 'expired' (case and surrounding spaces ignored);
    survived when none does and one says 'alive'.
    """
    status = F.lower(F.trim(F.col("hospitaldischargestatus")))
    agg = (patient.where(F.col(STAY).isNotNull())
           .groupBy(STAY)
           .agg(F.max((status == "expired").cast("int")).alias("_dead"),
                F.max((status == "alive").cast("int")).alias("_alive")))
    died = F.when(F.col("_dead") == 1, 1).when(F.col("_alive") == 1, 0)
    return agg.select(STAY, died.alias("died"))


def mortality_by_comorbidity(patient: DataFrame, per_stay: DataFrame) -> DataFrame:
    known = per_stay.join(stay_outcomes(patient).where(F.col("died").isNotNull()), STAY)
    long = indicators_long(known, "died")
    with_ = F.col("value") == 1
    agg = long.groupBy("indicator").agg(
        F.sum(with_.cast("long")).alias("stays_with"),
        F.sum((with_ & (F.col("died") == 1)).cast("long")).alias("deaths_with"),
        F.sum((~with_).cast("long")).alias("stays_without"),
        F.sum((~with_ & (F.col("died") == 1)).cast("long")).alias("deaths_without"),
    )
    names = per_stay.sparkSession.createDataFrame([(n,) for n in INDICATORS], "indicator string")
    out = names.join(agg, "indicator", "left").na.fill(
        0, ["stays_with", "deaths_with", "stays_without", "deaths_without"])
    return out.select("indicator", "stays_with", "deaths_with", "stays_without", "deaths_without",
                      share("deaths_with", "stays_with").alias("mortality_with"),
                      share("deaths_without", "stays_without").alias("mortality_without"))


def mortality_by_comorbidity_count(patient: DataFrame, per_stay: DataFrame) -> DataFrame:
    known = per_stay.join(stay_outcomes(patient).where(F.col("died").isNotNull()), STAY)
    agg = (known.select(indicator_count().alias("indicators"), "died")
           .groupBy("indicators")
           .agg(F.count(F.lit(1)).alias("stays"), F.sum("died").cast("bigint").alias("deaths")))
    return agg.select("indicators", "stays", "deaths", share("deaths", "stays").alias("mortality"))


def person_stays(patient: DataFrame, per_stay: DataFrame) -> DataFrame:
    """Distinct (trimmed person, hospital stay) pairs with the stay's 30-bit indicator mask."""
    pairs = (patient.select(F.btrim(F.col(PERSON), F.lit(" ")).alias(PERSON), STAY)
             .where(F.col(PERSON).isNotNull() & F.col(STAY).isNotNull()).distinct())
    masks = per_stay.select(STAY, indicator_mask_from_columns().alias(IND_MASK))
    return pairs.join(masks, STAY)


def person_comorbidity_history(patient: DataFrame, per_stay: DataFrame) -> DataFrame:
    agg = person_stays(patient, per_stay).groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("hospital_stays"),
        F.bit_or(IND_MASK).alias("_ever"), F.bit_and(IND_MASK).alias("_always"))
    return agg.select(PERSON, "hospital_stays",
                      indicator_names_from_mask(F.col("_ever")).alias("ever"),
                      indicator_names_from_mask(F.col("_always")).alias("always"))


def persons_with_changed_profile(patient: DataFrame, per_stay: DataFrame) -> DataFrame:
    agg = person_stays(patient, per_stay).groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("hospital_stays"),
        F.countDistinct(IND_MASK).alias("profiles"))
    return agg.where((F.col("hospital_stays") >= 2) & (F.col("profiles") >= 2))


def unit_type_comorbidity_mix(patient: DataFrame, stay_masks: DataFrame) -> DataFrame:
    """Per ICU type: its unit stays and how many have each indicator in their profile row."""
    rows = (patient.select("unittype", STAY).join(stay_masks, STAY, "left")
            .select("unittype", *indicator_columns_from_mask(F.col(MASK))))
    agg = rows.groupBy("unittype").agg(F.count(F.lit(1)).alias("unit_stays"), *_indicator_sums())
    long = indicators_long(agg, "unittype", "unit_stays", value="with_indicator")
    return long.select("unittype", "indicator", F.col("unit_stays").cast("bigint"),
                       F.col("with_indicator").cast("bigint"),
                       share("with_indicator", "unit_stays").alias("share"))


def hospital_rank_by_indicator(by_hospital: DataFrame, min_stays: int = 50,
                               top: int = 10) -> DataFrame:
    """Per indicator, hospitals ranked by share (ties share a rank, next rank skips)."""
    eligible = by_hospital.where(F.col("total_stays") >= min_stays)
    w = Window.partitionBy("indicator").orderBy(F.col("share").desc())
    ranked = eligible.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        "indicator", "hospitalid", "share", "total_stays", "rank")


# ---- SQL statements of the same results (DuckDB dialect, tables as views) ----------------

PER_STAY_SQL = """
linked AS (
  SELECT p.patienthealthsystemstayid, {code} AS code
  FROM diagnosis d JOIN patient p ON d.patientunitstayid = p.patientunitstayid
  WHERE d.icd9code <> ''),
flagged AS (SELECT patienthealthsystemstayid, {flags} FROM linked),
pooled AS (SELECT patienthealthsystemstayid, {max_flags} FROM flagged
           GROUP BY patienthealthsystemstayid),
stays AS (SELECT DISTINCT patienthealthsystemstayid FROM patient
          WHERE patienthealthsystemstayid IS NOT NULL),
per_stay AS (SELECT s.patienthealthsystemstayid, {indicators}
             FROM stays s LEFT JOIN pooled g
             ON s.patienthealthsystemstayid = g.patienthealthsystemstayid)"""

COMORBIDITY_PREVALENCE_SQL = "WITH" + PER_STAY_SQL + """,
long AS (UNPIVOT per_stay ON {indicator_list} INTO NAME indicator VALUE v)
SELECT indicator, CAST(SUM(v) AS BIGINT) AS stays, COUNT(*) AS total_stays,
       SUM(v) / COUNT(*) AS share
FROM long GROUP BY indicator"""

PREVALENCE_BY_HOSPITAL_SQL = "WITH" + PER_STAY_SQL + """,
pairs AS (SELECT DISTINCT patienthealthsystemstayid, hospitalid FROM patient
          WHERE patienthealthsystemstayid IS NOT NULL),
long AS (UNPIVOT (SELECT * FROM pairs JOIN per_stay USING (patienthealthsystemstayid))
         ON {indicator_list} INTO NAME indicator VALUE v)
SELECT hospitalid, indicator, CAST(SUM(v) AS BIGINT) AS stays, COUNT(*) AS total_stays,
       SUM(v) / COUNT(*) AS share
FROM long GROUP BY hospitalid, indicator"""

COMORBIDITY_COUNT_DISTRIBUTION_SQL = "WITH" + PER_STAY_SQL + """
SELECT CAST(({indicator_sum}) AS INTEGER) AS indicators, COUNT(*) AS stays
FROM per_stay GROUP BY 1"""

MORTALITY_BY_COMORBIDITY_COUNT_SQL = "WITH" + PER_STAY_SQL + """,
outcome AS (
  SELECT patienthealthsystemstayid,
         CASE WHEN MAX(CASE WHEN lower(trim(hospitaldischargestatus)) = 'expired' THEN 1 ELSE 0 END) = 1 THEN 1
              WHEN MAX(CASE WHEN lower(trim(hospitaldischargestatus)) = 'alive' THEN 1 ELSE 0 END) = 1 THEN 0
         END AS died
  FROM patient WHERE patienthealthsystemstayid IS NOT NULL GROUP BY patienthealthsystemstayid)
SELECT CAST(({indicator_sum}) AS INTEGER) AS indicators, COUNT(*) AS stays,
       CAST(SUM(died) AS BIGINT) AS deaths, SUM(died) / COUNT(*) AS mortality
FROM per_stay JOIN outcome USING (patienthealthsystemstayid)
WHERE died IS NOT NULL GROUP BY 1"""

# ``{profile}`` stands for the statement of the profile per hospital stay, ``{points}`` for the sum of points.
WEIGHTED_COMORBIDITY_SCORE_SQL = "SELECT patienthealthsystemstayid, CAST({points} AS INTEGER) FROM ({profile})"
