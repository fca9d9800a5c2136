"""When comorbidities are first charted, and how the two code readings differ.

A diagnosis *feeds* an indicator when its code sets one of the indicator's flags
(hierarchies ignored, so ``dm`` feeds diabetes_uncomplicated even when ``dmcx`` is set).
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comorbid.functions.classify import fed_indicator_names, indicator_mask_from_columns
from comorbid.functions.rules import INDICATORS
from comorbid.operators.profile import MASK, STAY, UNIT, classify_diagnoses, indicators_long

LATE_MINUTES = 1440


def first_diagnosis_offset(patient: DataFrame, diagnosis: DataFrame,
                           per_stay: DataFrame) -> DataFrame:
    """For each indicator equal to 1 in a stay's profile, the earliest feeding offset.

    Diagnoses are reduced to the earliest offset per (unit stay, flag mask) before the join
    to patient, then expanded to the (at most 30) indicators each mask feeds.
    """
    classified = classify_diagnoses(diagnosis, "char5", UNIT, "diagnosisoffset")
    per_unit = (classified.where(F.col(UNIT).isNotNull() & (F.col(MASK) != 0))
                .groupBy(UNIT, MASK).agg(F.min("diagnosisoffset").alias("first_offset"),
                                         F.count(F.lit(1)).alias("_rows")))
    linked = per_unit.join(patient.select(UNIT, STAY).where(F.col(STAY).isNotNull()), UNIT)
    fed = linked.select(STAY, "first_offset",
                        F.explode(fed_indicator_names(F.col(MASK))).alias("indicator"))
    earliest = fed.groupBy(STAY, "indicator").agg(F.min("first_offset").alias("first_offset"))
    present = indicators_long(per_stay, STAY).where(F.col("value") == 1).select(STAY, "indicator")
    return present.join(earliest, [STAY, "indicator"], "left").select(
        STAY, "indicator", F.col("first_offset").cast("int"))


def late_onset_comorbidities(first_offsets: DataFrame) -> DataFrame:
    agg = first_offsets.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum((F.col("first_offset") > LATE_MINUTES).cast("long")).alias("late"))
    names = first_offsets.sparkSession.createDataFrame([(n,) for n in INDICATORS], "indicator string")
    out = names.join(agg, "indicator", "left").na.fill(0, ["stays", "late"])
    return out.select("indicator", F.col("stays").cast("bigint"), F.col("late").cast("bigint"),
                      F.try_divide(F.col("late").cast("double"), F.col("stays").cast("double"))
                      .alias("share"))


def onset_times(patient: DataFrame, diagnosis: DataFrame, per_stay: DataFrame) -> DataFrame:
    """``(hospital stay, indicator, at)``: minutes from hospital admission to the first diagnosis behind it.

    Only indicators equal to 1 in the stay's profile, and only those with a known time.
    """
    per_unit = (classify_diagnoses(diagnosis, "char5", UNIT, "diagnosisoffset").where(F.col(MASK) != 0)
                .groupBy(UNIT, MASK).agg(F.min("diagnosisoffset").alias("first_offset")))
    admitted = patient.select(UNIT, STAY, F.col("hospitaladmitoffset").cast("long").alias("admitted")).where(F.col(STAY).isNotNull())
    fed = per_unit.join(admitted, UNIT).select(
        STAY, (F.col("first_offset") - F.col("admitted")).alias("at"), F.explode(fed_indicator_names(F.col(MASK))).alias("indicator"))
    present = indicators_long(per_stay, STAY).where(F.col("value") == 1).select(STAY, "indicator")
    return fed.where("at is not null").groupBy(STAY, "indicator").agg(F.min("at").alias("at")).join(present, [STAY, "indicator"])


def comorbidity_onset_sequences(patient: DataFrame, diagnosis: DataFrame, per_stay: DataFrame,
                                min_per_mille: int = 2) -> DataFrame:
    """Orders in which two or more comorbidities appear in at least so many of a thousand stays.

    Comorbidities that start at the same minute have no order between them.
    """
    starts = onset_times(patient, diagnosis, per_stay)
    together = starts.groupBy(STAY, "at").agg(F.collect_list("indicator").alias("names"))
    histories = (together.groupBy(STAY).agg(F.array_sort(F.collect_list(F.struct("at", "names"))).alias("steps"))
                 .where(F.size("steps") > 1).select(F.col("steps.names").alias("sequence")).persist())
    try:
        stays, long = per_stay.count(), histories.count()
        fewest = max(-(-stays * min_per_mille // 1000), 1)
        if long < fewest:
            return per_stay.sparkSession.createDataFrame([], "sequence array<string>, stays bigint, support double")
        # Half a stay below the limit, so that rounding cannot lift it above a whole number.
        found = PrefixSpan(minSupport=(fewest - 0.5) / long, maxPatternLength=len(INDICATORS)).findFrequentSequentialPatterns(histories)
        single = (F.size("sequence") > 1) & F.forall("sequence", lambda names: F.size(names) == 1)
        return found.where(single).select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("stays"), (F.col("freq") / stays).alias("support"))
    finally:
        histories.unpersist()


def profile_diff(before: DataFrame, after: DataFrame, left: str, right: str) -> DataFrame:
    """Per hospital stay and indicator where two per-stay profiles differ.

    A stay enters the join as one row with its packed profile; only differences are expanded.
    """
    a = before.select(STAY, indicator_mask_from_columns().alias("a"))
    b = after.select(STAY, indicator_mask_from_columns().alias("b"))
    both = a.join(b, STAY, "full").na.fill(0, ["a", "b"]).where("a <> b")

    def value(side: str, i: int) -> F.Column:
        return F.col(side).bitwiseAND(F.lit(1 << i)).cast("boolean").cast("int")

    differences = F.array_compact(F.array(*[
        F.when(value("a", i) != value("b", i),
               F.struct(F.lit(name).alias("indicator"), value("a", i).alias(left), value("b", i).alias(right)))
        for i, name in enumerate(INDICATORS)]))
    return both.select(STAY, F.inline(differences))
