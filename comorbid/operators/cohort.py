"""Case-control cohorts: deaths paired with comparable survivors.

Stays are comparable when they have the same comorbidities and the same age bands and genders.
Within such a group, the deaths and the survivors are each numbered without gaps, and equal
numbers form a pair; this leaves nobody unpaired whom another choice could have paired.  The largest
group, stays without any comorbidity, may hold much of the table, so a group is numbered in parts
and the parts are then put end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comorbid.functions.classify import indicator_mask_from_columns
from comorbid.operators.analytics import age_band, gender_group, stay_outcomes
from comorbid.operators.profile import STAY

#: Parts in which a group is numbered.
PARTS = 256
_GROUP = ["profile", "people", "died"]


def comparable_stays(patient: DataFrame, per_stay: DataFrame) -> DataFrame:
    """Hospital stays of known outcome (``died`` 1 or 0) with what makes them comparable."""
    people = (patient.where(F.col(STAY).isNotNull()).groupBy(STAY).agg(F.array_sort(F.collect_set(
        F.struct(age_band(F.col("age")).alias("age_band"), gender_group(F.col("gender")).alias("gender")))).alias("people")))
    known = stay_outcomes(patient).where("died is not null")
    return per_stay.select(STAY, indicator_mask_from_columns().alias("profile")).join(known, STAY).join(people, STAY)


def numbered(stays: DataFrame) -> DataFrame:
    """``stays`` with ``number``, gapless from 1 within each group and outcome."""
    within = Window.partitionBy(*_GROUP, "part").orderBy(STAY)
    placed = (stays.withColumn("part", F.pmod(F.xxhash64(STAY), F.lit(PARTS)))
              .withColumn("place", F.row_number().over(within)))
    before = Window.partitionBy(*_GROUP).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(*_GROUP, "part").agg(F.max("place").alias("size"))
              .select(*_GROUP, "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")))
    return placed.join(starts, [*_GROUP, "part"]).select(*stays.columns, (F.col("start") + F.col("place")).alias("number"))


def match_deaths_to_survivors(patient: DataFrame, per_stay: DataFrame) -> DataFrame:
    """Each hospital stay that ended in death and a comparable one survived, or null if none is left."""
    stays = numbered(comparable_stays(patient, per_stay))
    same = ["profile", "people", "number"]
    cases = stays.where("died = 1").select(F.col(STAY).alias("case_stay"), *same)
    controls = stays.where("died = 0").select(F.col(STAY).alias("control_stay"), *same)
    return cases.join(controls, same, "left").select("case_stay", "control_stay")
