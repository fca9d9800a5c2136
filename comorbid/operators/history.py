"""The past of the diagnosis table: every version of each row, and the comorbidities they gave.

Changes apply in order of ``changed_at``, however late they arrive.  Each one ends the version
before it, so looking up the next change of the same diagnosis gives every version the time during
which it was valid.

Comorbidity periods come from a sweep: a version that feeds an indicator adds one at its start and
takes one away at its end, and the indicator is 1 while the sum is positive.  The sums are kept for
each hospital stay and indicator, and changes at the same time are added up first, so neither
overlapping diagnoses nor one that replaces another break a period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comorbid.functions.classify import mask_has
from comorbid.functions.rules import FLAG_BIT, INDICATOR_RULES, flags_bits
from comorbid.operators.changes import DIAGNOSIS_COLUMNS, VALID_CHANGES_SQL, usable_changes
from comorbid.operators.profile import MASK, STAY, UNIT, code_dictionary
from comorbid.operators.sizing import broadcast_if_small
from comorbid.sources.tables import conform

ID = "diagnosisid"


def diagnosis_version_history(diagnosis: DataFrame, changes: DataFrame, columns=DIAGNOSIS_COLUMNS) -> DataFrame:
    """Every version of each diagnosis, numbered, with ``valid_from`` and ``valid_to``.

    The row in ``diagnosis`` is the first version and has no start; versions without an end are
    current.  Deletes end a version and start none.  Of changes to a diagnosis at the same time only
    the last in the feed applies.  Fewer ``columns`` make the shuffle smaller.
    """
    image = F.struct(*(c for c in columns if c != ID)).alias("image")
    first = conform(diagnosis, "diagnosis", [ID, *(c for c in columns if c != ID)]).select(
        ID, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(False).alias("changed"), F.lit(0).cast("bigint").alias("change_seq"),
        F.struct(F.lit(True).alias("exists"), image).alias("applied"))
    later = usable_changes(changes).select(
        ID, F.col("changed_at").alias("valid_from"), F.lit(True).alias("changed"), "change_seq",
        F.struct((F.col("op") != "delete").alias("exists"), image).alias("applied"))
    # One shuffle brings together all that happened to a diagnosis; copies and overruled changes go after it.
    applied = first.union(later).repartition(ID).groupBy(ID, "valid_from", "changed").agg(F.max_by("applied", "change_seq").alias("applied"))
    in_time = Window.partitionBy(ID).orderBy(F.asc_nulls_first("valid_from"), "changed")
    rows = applied.select(
        "*", F.lead("valid_from").over(in_time).alias("valid_to"),
        F.count_if("applied.exists").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("version"))
    return rows.where("applied.exists").select(ID, "version", "valid_from", "valid_to", *(f"applied.image.{c}" for c in columns if c != ID))


def stay_version_masks(patient: DataFrame, diagnosis: DataFrame, changes: DataFrame) -> DataFrame:
    """``(hospital stay, flag mask, valid_from, valid_to)`` of every version that sets a flag."""
    raw = diagnosis.select("icd9code").union(changes.select("icd9code"))
    # Codes without flags are left out afterwards; a filter before would classify every row, not every code.
    codes = broadcast_if_small(code_dictionary(raw).select("icd9code", MASK)).where(F.col(MASK) != 0)
    stays = patient.select(UNIT, STAY).where(F.col(STAY).isNotNull())
    return (diagnosis_version_history(diagnosis, changes, (UNIT, "icd9code")).select(UNIT, "icd9code", "valid_from", "valid_to")
            .join(codes, "icd9code").join(stays, UNIT).select(STAY, MASK, "valid_from", "valid_to"))


def indicator_periods(masks: DataFrame, hierarchies: bool = True) -> DataFrame:
    """Unbroken periods during which each indicator is 1, from rows of ``stay_version_masks``.

    Without ``hierarchies``, a more severe condition does not end a milder one.
    """
    def fed(name: str, feeders: tuple[str, ...], cleared: str | None):
        clears = mask_has(F.col(MASK), FLAG_BIT[cleared]) if cleared and hierarchies else F.lit(False)
        parts = F.struct(F.lit(name).alias("indicator"), mask_has(F.col(MASK), flags_bits(feeders)).cast("int").alias("sets"),
                         clears.cast("int").alias("clears"))
        return F.when((parts["sets"] + parts["clears"]) > 0, parts)

    long = masks.select(STAY, "valid_from", "valid_to", F.inline(F.array_compact(F.array(*(fed(*rule) for rule in INDICATOR_RULES)))))
    start = F.struct(F.col("valid_from").alias("at"), "sets", "clears")
    end = F.struct(F.col("valid_to").alias("at"), (-F.col("sets")).alias("sets"), (-F.col("clears")).alias("clears"))
    both = F.array_compact(F.array(start, F.when(F.col("valid_to").isNotNull(), end)))
    steps = long.select(STAY, "indicator", F.inline(both)).groupBy(STAY, "indicator", "at").agg(F.sum("sets").alias("sets"), F.sum("clears").alias("clears"))
    in_time = Window.partitionBy(STAY, "indicator").orderBy(F.asc_nulls_first("at"))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    states = steps.select(STAY, "indicator", "at", ((F.sum("sets").over(so_far) > 0) & (F.sum("clears").over(so_far) == 0)).alias("on"))
    turns = states.withColumn("was", F.lag("on", 1, False).over(in_time)).where("on <> was")
    return turns.withColumn("valid_to", F.lead("at").over(in_time)).where("on").select(
        STAY, "indicator", F.row_number().over(in_time).alias("period"), F.col("at").alias("valid_from"), "valid_to")


def comorbidity_periods(patient: DataFrame, diagnosis: DataFrame, changes: DataFrame) -> DataFrame:
    """When each hospital stay had each comorbidity.

    The rows valid at a moment give the profile built from only the changes up to then.
    """
    return indicator_periods(stay_version_masks(patient, diagnosis, changes))


# ---- SQL statement of the same result (DuckDB dialect, tables as views) -------------------

DIAGNOSIS_VERSION_HISTORY_SQL = "WITH" + VALID_CHANGES_SQL + """,
applied AS (
  SELECT diagnosisid, patientunitstayid, activeupondischarge, diagnosisoffset, diagnosisstring, icd9code, diagnosispriority,
         changed_at AS valid_from, op_n
  FROM valid QUALIFY row_number() OVER (PARTITION BY diagnosisid, changed_at ORDER BY change_seq DESC) = 1
  UNION ALL SELECT DISTINCT *, NULL, 'insert' FROM diagnosis),
timed AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY diagnosisid ORDER BY valid_from NULLS FIRST) AS valid_to FROM applied)
SELECT diagnosisid, row_number() OVER (PARTITION BY diagnosisid ORDER BY valid_from NULLS FIRST) AS version, valid_from, valid_to,
       patientunitstayid, activeupondischarge, diagnosisoffset, diagnosisstring, icd9code, diagnosispriority
FROM timed WHERE op_n <> 'delete'"""
