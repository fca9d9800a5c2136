"""In-hospital survival curves (Kaplan-Meier) with and without each comorbidity.

A curve needs running totals over all times of a group, and a group holds nearly all stays.  Times
are therefore counted first and the totals built in two steps: over days, and over the minutes of
each day.  No task orders more than the days of one curve or the minutes of one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comorbid.functions.classify import indicator_names
from comorbid.functions.rules import INDICATORS
from comorbid.operators.analytics import stay_outcomes
from comorbid.operators.profile import STAY

DAY = 1440
_CURVE = ["indicator", "present"]


def stay_minutes(patient: DataFrame) -> DataFrame:
    """Minutes from hospital admission to discharge: the longest of the stay's patient rows, none below zero."""
    minutes = F.col("hospitaldischargeoffset").cast("long") - F.col("hospitaladmitoffset")
    return (patient.where(F.col(STAY).isNotNull()).groupBy(STAY).agg(F.max(minutes).alias("minutes")).where("minutes >= 0"))


def _running(rows: DataFrame) -> DataFrame:
    """``at_risk`` and ``survival`` at each time of each curve, from ``stays`` and ``deaths`` at that time."""
    rows = rows.withColumn("day", F.expr(f"minutes div {DAY}"))
    days = rows.groupBy(*_CURVE, "day").agg(F.sum("stays").alias("stays"))
    later_days = Window.partitionBy(*_CURVE).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*_CURVE, "day", F.coalesce(F.sum("stays").over(later_days), F.lit(0)).alias("later"))
    later_minutes = Window.partitionBy(*_CURVE, "day").orderBy(F.desc("minutes"))
    at_risk = F.col("later") + F.sum("stays").over(later_minutes)
    rows = rows.join(days, [*_CURVE, "day"]).withColumn("at_risk", at_risk).where("deaths > 0")

    # Products as sums of logarithms; once all have died, nothing is left to multiply.
    rows = rows.withColumns({"left": F.when(F.col("deaths") < F.col("at_risk"), F.log(1 - F.col("deaths") / F.col("at_risk"))).otherwise(0.0),
                             "over": F.col("deaths") == F.col("at_risk")})
    days = rows.groupBy(*_CURVE, "day").agg(F.sum("left").alias("left"))
    earlier_days = Window.partitionBy(*_CURVE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*_CURVE, "day", F.coalesce(F.sum("left").over(earlier_days), F.lit(0.0)).alias("before"))
    so_far = Window.partitionBy(*_CURVE, "day").orderBy("minutes")
    return (rows.withColumn("left", F.sum("left").over(so_far)).join(days, [*_CURVE, "day"])
            .withColumn("survival", F.when(F.col("over"), 0.0).otherwise(F.exp(F.col("before") + F.col("left")))))


def survival_by_comorbidity(patient: DataFrame, per_stay: DataFrame) -> DataFrame:
    """One row per indicator, presence and time at which stays of that group died.

    Stays of unknown outcome or length are left out.  Everybody counts as at risk up to their own
    discharge or death.
    """
    known = stay_outcomes(patient).where("died is not null").join(stay_minutes(patient), STAY)
    stays = per_stay.select(STAY, indicator_names().alias("names")).join(known, STAY)
    sums = [F.sum("stays").alias("stays"), F.sum("deaths").alias("deaths")]
    alike = stays.groupBy("names", "minutes").agg(F.count("*").alias("stays"), F.sum("died").alias("deaths"))
    present = F.transform(F.array(*map(F.lit, INDICATORS)), lambda n: F.struct(
        n.alias("indicator"), F.array_contains("names", n).cast("int").alias("present")))
    times = alike.select("minutes", "stays", "deaths", F.inline(present)).groupBy(*_CURVE, "minutes").agg(*sums)
    return _running(times).select(*_CURVE, "minutes", "at_risk", "deaths", "survival")


# ---- SQL statement of the same result (DuckDB dialect, tables as views) -------------------
# ``{profile}`` stands for the statement of the profile per hospital stay.

SURVIVAL_BY_COMORBIDITY_SQL = """
WITH stays AS (
  SELECT patienthealthsystemstayid, max(hospitaldischargeoffset - hospitaladmitoffset) AS minutes,
         coalesce(bool_or(lower(trim(hospitaldischargestatus)) = 'expired'), false) AS died,
         coalesce(bool_or(lower(trim(hospitaldischargestatus)) = 'alive'), false) AS alive
  FROM patient WHERE patienthealthsystemstayid IS NOT NULL GROUP BY 1),
long AS (
  SELECT indicator, present, minutes, died
  FROM (UNPIVOT ({profile}) ON COLUMNS(* EXCLUDE patienthealthsystemstayid) INTO NAME indicator VALUE present)
  JOIN stays USING (patienthealthsystemstayid)
  WHERE (died OR alive) AND minutes >= 0),
times AS (
  SELECT indicator, present, minutes, count_if(died) AS deaths,
         sum(count(*)) OVER (PARTITION BY indicator, present ORDER BY minutes DESC) AS at_risk
  FROM long GROUP BY indicator, present, minutes)
SELECT indicator, present, CAST(minutes AS BIGINT), CAST(at_risk AS BIGINT), CAST(deaths AS BIGINT),
       product(1 - deaths / at_risk) OVER (PARTITION BY indicator, present ORDER BY minutes)
FROM times WHERE deaths > 0"""
