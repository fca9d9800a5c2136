"""The comorbidity build: from patient and diagnosis rows to 30 indicators per stay.

The pipeline, with the Spark plan it compiles to::

    distinct usable raw codes --> normalise --> classify into a 41-bit flag mask
      (the code dictionary: a few thousand rows, broadcast after a size check)
    diagnosis --(usable code)--> join the dictionary on the raw code
      --> bit_or per ICU unit stay          (partial + final hash aggregate, shuffle 1)
      --> join patient on unit stay         (patient shuffled on unit stay, shuffle 2)
      --> bit_or per hospital stay          (partial + final hash aggregate, shuffle 3)
      --> left join back to patient rows    (sort-merge or AQE broadcast, shuffle 4)
      --> 30 indicators by bit tests --> sort by hospital stay (range shuffle)

The 243 rule arms are evaluated once per distinct raw code, not once per diagnosis row: the
work of classification grows with the code vocabulary, and each row pays one hash lookup.
Classifying and pooling *before* the join to patient means the join sees one row per unit stay,
not one per diagnosis, and a unit stay or code that holds a large share of all diagnoses
is collapsed map-side instead of landing in one join task.  Pooling is a ``bit_or`` of a
bigint, so repeated diagnosis rows change nothing and the shuffle carries 8 bytes per row
instead of 41 flag columns.

All functions take DataFrames and return lazy DataFrames; ``mode`` is ``"char5"`` (the
classic five-character reading) or ``"full"`` (see ``comorbid.functions.codes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comorbid.functions.classify import (
    flag_columns_from_mask,
    flag_mask,
    indicator_columns_from_mask,
)
from comorbid.functions.codes import is_usable_code, normalized_code
from comorbid.functions.rules import INDICATORS
from comorbid.operators.sizing import broadcast_if_small
from comorbid.sources.tables import conform

UNIT = "patientunitstayid"
STAY = "patienthealthsystemstayid"
PERSON = "uniquepid"
MASK = "flag_mask"


def _check_code_column(diagnosis: DataFrame) -> None:
    conform(diagnosis, "diagnosis", ["icd9code"])


def drop_blank_codes(diagnosis: DataFrame) -> DataFrame:
    """Keep diagnosis rows whose raw code is neither NULL nor exactly ''; all columns kept.

    The filter is a plain comparison, so it is pushed down into the Parquet scan.
    """
    _check_code_column(diagnosis)
    return diagnosis.where(is_usable_code(F.col("icd9code")))


def normalize_codes(diagnosis: DataFrame, mode: str = "char5") -> DataFrame:
    """Usable diagnosis rows with their raw code and its normalised form ``code``."""
    return drop_blank_codes(diagnosis).select(
        "diagnosisid", UNIT, "icd9code", normalized_code(F.col("icd9code"), mode).alias("code")
    )


def link_diagnoses(patient: DataFrame, diagnosis: DataFrame, mode: str = "char5") -> DataFrame:
    """Each usable diagnosis with the hospital stay of its unit stay (inner join).

    Orphan diagnoses and NULL unit stays drop out; a diagnosis matching two patient rows
    appears twice.
    """
    codes = normalize_codes(diagnosis, mode).select("diagnosisid", UNIT, "code")
    stays = patient.select(UNIT, STAY)
    return codes.join(stays, UNIT, "inner").select("diagnosisid", UNIT, STAY, "code")


def code_dictionary(diagnosis: DataFrame, mode: str = "char5") -> DataFrame:
    """Every distinct usable raw code with its normalised ``code`` and its flag mask."""
    raw = drop_blank_codes(diagnosis).select("icd9code").distinct()
    code = normalized_code(F.col("icd9code"), mode)
    return raw.select("icd9code", code.alias("code"), flag_mask(code).alias(MASK))


def classify_diagnoses(diagnosis: DataFrame, mode: str = "char5", *columns: str) -> DataFrame:
    """Usable diagnosis rows (the given columns) with ``code`` and flag mask attached.

    The dictionary of distinct raw codes is measured and broadcast when it fits the
    session's broadcast threshold; otherwise the lookup is a shuffle join on the raw code.
    """
    dictionary = broadcast_if_small(code_dictionary(diagnosis, mode))
    rows = drop_blank_codes(diagnosis).select(*columns, "icd9code")
    return rows.join(dictionary, "icd9code", "inner")


def flag_diagnoses(patient: DataFrame, diagnosis: DataFrame, mode: str = "char5") -> DataFrame:
    """Every linked diagnosis with the 41 rule flags, each 1 or NULL."""
    classified = classify_diagnoses(diagnosis, mode, "diagnosisid", UNIT)
    linked = classified.join(patient.select(UNIT, STAY), UNIT, "inner")
    return linked.select("diagnosisid", STAY, "code", *flag_columns_from_mask(F.col(MASK)))


def diagnosis_masks(diagnosis: DataFrame, mode: str = "char5") -> DataFrame:
    """(unit stay, flag mask) for every usable diagnosis row."""
    return classify_diagnoses(diagnosis, mode, UNIT).select(UNIT, MASK)


def unit_stay_masks(diagnosis: DataFrame, mode: str = "char5",
                    flagged_only: bool = False) -> DataFrame:
    """Flags pooled per unit stay: one row per non-NULL unit stay with a usable code.

    ``flagged_only`` drops diagnoses that set no flag before the shuffle; use it when unit
    stays without any flag are not needed (they pool to zeros anyway).
    """
    masks = diagnosis_masks(diagnosis, mode).where(F.col(UNIT).isNotNull())
    if flagged_only:
        masks = masks.where(F.col(MASK) != 0)
    return masks.groupBy(UNIT).agg(F.bit_or(MASK).alias(MASK))


def linked_unit_masks(patient: DataFrame, diagnosis: DataFrame, mode: str = "char5",
                      flagged_only: bool = False) -> DataFrame:
    """Pooled unit-stay masks joined to their patient rows: (unit, hospital stay, mask)."""
    return unit_stay_masks(diagnosis, mode, flagged_only).join(
        patient.select(UNIT, STAY), UNIT, "inner"
    )


def stay_masks(patient: DataFrame, diagnosis: DataFrame, mode: str = "char5",
               flagged_only: bool = False, keep_null_stay: bool = False) -> DataFrame:
    """Flags pooled per hospital stay: one row per hospital stay with a linked diagnosis.

    All NULL hospital stays form one group only when ``keep_null_stay`` is set; that group
    never joins back to a patient row, so the profile does not need it.
    """
    linked = linked_unit_masks(patient, diagnosis, mode, flagged_only)
    if not keep_null_stay:
        linked = linked.where(F.col(STAY).isNotNull())
    return linked.groupBy(STAY).agg(F.bit_or(MASK).alias(MASK))


def rollup_stay_flags(patient: DataFrame, diagnosis: DataFrame, mode: str = "char5") -> DataFrame:
    """41 flags per hospital stay with a linked diagnosis, each 1 or NULL; NULL key kept."""
    masks = stay_masks(patient, diagnosis, mode, keep_null_stay=True)
    return masks.select(STAY, *flag_columns_from_mask(F.col(MASK)))


def stay_indicators(patient: DataFrame, diagnosis: DataFrame, mode: str = "char5") -> DataFrame:
    """30 indicators per row of ``rollup_stay_flags`` (NULL key included)."""
    masks = stay_masks(patient, diagnosis, mode, keep_null_stay=True)
    return masks.select(STAY, *indicator_columns_from_mask(F.col(MASK)))


def attach_to_patients(patient: DataFrame, diagnosis: DataFrame, mode: str = "char5") -> DataFrame:
    """Every patient row with its hospital stay's 41 pooled flags (all NULL when none).

    A NULL hospital stay id never matches, not even the NULL group.
    """
    masks = stay_masks(patient, diagnosis, mode)
    return (patient.select(PERSON, STAY)
            .join(masks, STAY, "left")
            .select(PERSON, STAY, *flag_columns_from_mask(F.col(MASK))))


def comorbidity_profile(patient: DataFrame, diagnosis: DataFrame, mode: str = "char5",
                        ordered: bool = True) -> DataFrame:
    """One row per patient row: person, hospital stay and the 30 indicators.

    Indicators pool every diagnosis of every unit stay of the hospital stay; a NULL
    hospital stay gives zeros.  Rows are ordered by hospital stay, NULLs last, unless
    ``ordered`` is False (for writers and aggregations that do not need the order).
    """
    masks = stay_masks(patient, diagnosis, mode, flagged_only=True)
    out = (patient.select(PERSON, STAY)
           .join(masks, STAY, "left")
           .select(PERSON, STAY, *indicator_columns_from_mask(F.col(MASK))))
    return out.orderBy(F.col(STAY).asc_nulls_last()) if ordered else out


def stay_profile_masks(patient: DataFrame, diagnosis: DataFrame, mode: str = "char5") -> DataFrame:
    """(hospital stay, pooled mask) for every distinct non-NULL hospital stay of patient.

    Stays without diagnoses get mask 0.  Built as one aggregation over the union of the
    linked masks and the patient's stay ids, so the distinct and the pooling share a
    single shuffle on the hospital stay.
    """
    linked = (linked_unit_masks(patient, diagnosis, mode, flagged_only=True)
              .select(STAY, MASK))
    stays = patient.select(STAY, F.lit(0).cast("bigint").alias(MASK))
    return (linked.unionByName(stays)
            .where(F.col(STAY).isNotNull())
            .groupBy(STAY).agg(F.bit_or(MASK).alias(MASK)))


def profile_per_hospital_stay(patient: DataFrame, diagnosis: DataFrame,
                              mode: str = "char5") -> DataFrame:
    """One row per distinct non-NULL hospital stay with its 30 indicators."""
    masks = stay_profile_masks(patient, diagnosis, mode)
    return masks.select(STAY, *indicator_columns_from_mask(F.col(MASK)))


def unit_stay_indicators(patient: DataFrame, diagnosis: DataFrame, mode: str = "char5") -> DataFrame:
    """Per patient row, the 30 indicators from that unit stay's own diagnoses only."""
    masks = unit_stay_masks(diagnosis, mode, flagged_only=True)
    return (patient.select(UNIT)
            .join(masks, UNIT, "left")
            .select(UNIT, *indicator_columns_from_mask(F.col(MASK))))


def chf_stays(patient: DataFrame, diagnosis: DataFrame, mode: str = "char5") -> DataFrame:
    """Hospital stays whose congestive heart failure indicator is 1, each once."""
    per_stay = profile_per_hospital_stay(patient, diagnosis, mode)
    return per_stay.where(F.col("congestive_heart_failure") == 1).select(STAY)


def indicators_long(per_stay: DataFrame, *keys: str, value: str = "value") -> DataFrame:
    """Unpivot the 30 indicator columns into (keys..., indicator, value) rows."""
    return per_stay.unpivot(list(keys), list(INDICATORS), "indicator", value)


# ---- SQL statements of the same results (DuckDB dialect, tables as views) ----------------
# Placeholders are filled by ``comorbid.functions.sqltext.render``.

LINKED_SQL = """
linked AS (
  SELECT d.diagnosisid, d.patientunitstayid, p.patienthealthsystemstayid, {code} AS code
  FROM diagnosis d JOIN patient p ON d.patientunitstayid = p.patientunitstayid
  WHERE d.icd9code <> ''
),
flagged AS (SELECT diagnosisid, patienthealthsystemstayid, code, {flags} FROM linked),
pooled AS (
  SELECT patienthealthsystemstayid, {max_flags} FROM flagged GROUP BY patienthealthsystemstayid
)"""

COMORBIDITY_PROFILE_SQL = "WITH" + LINKED_SQL + """
SELECT p.uniquepid, p.patienthealthsystemstayid, {indicators}
FROM patient p LEFT JOIN pooled g ON p.patienthealthsystemstayid = g.patienthealthsystemstayid
ORDER BY p.patienthealthsystemstayid NULLS LAST"""

PROFILE_PER_HOSPITAL_STAY_SQL = "WITH" + LINKED_SQL + """,
stays AS (SELECT DISTINCT patienthealthsystemstayid FROM patient
          WHERE patienthealthsystemstayid IS NOT NULL)
SELECT s.patienthealthsystemstayid, {indicators}
FROM stays s LEFT JOIN pooled g ON s.patienthealthsystemstayid = g.patienthealthsystemstayid"""

ROLLUP_STAY_FLAGS_SQL = "WITH" + LINKED_SQL + "\nSELECT * FROM pooled"

STAY_INDICATORS_SQL = "WITH" + LINKED_SQL + "\nSELECT patienthealthsystemstayid, {indicators} FROM pooled"

ATTACH_TO_PATIENTS_SQL = "WITH" + LINKED_SQL + """
SELECT p.uniquepid, p.patienthealthsystemstayid, {flag_list}
FROM patient p LEFT JOIN pooled g ON p.patienthealthsystemstayid = g.patienthealthsystemstayid"""

FLAG_DIAGNOSES_SQL = "WITH" + LINKED_SQL + "\nSELECT diagnosisid, patienthealthsystemstayid, code, {flag_list} FROM flagged"

LINK_DIAGNOSES_SQL = "WITH" + LINKED_SQL + "\nSELECT diagnosisid, patientunitstayid, patienthealthsystemstayid, code FROM linked"

CHF_STAYS_SQL = "WITH" + LINKED_SQL + """
SELECT DISTINCT p.patienthealthsystemstayid
FROM patient p JOIN pooled g ON p.patienthealthsystemstayid = g.patienthealthsystemstayid
WHERE g.chf = 1 OR g.htnwchf = 1 OR g.hhrwchf = 1 OR g.hhrwhrf = 1"""

UNIT_STAY_INDICATORS_SQL = """
WITH coded AS (SELECT patientunitstayid, {code} AS code FROM diagnosis WHERE icd9code <> ''),
flagged AS (SELECT patientunitstayid, {flags} FROM coded),
pooled AS (SELECT patientunitstayid, {max_flags} FROM flagged GROUP BY patientunitstayid)
SELECT p.patientunitstayid, {indicators}
FROM patient p LEFT JOIN pooled g ON p.patientunitstayid = g.patientunitstayid"""

NORMALIZE_CODES_SQL = """
SELECT diagnosisid, patientunitstayid, icd9code, {code} AS code FROM diagnosis WHERE icd9code <> ''"""

DROP_BLANK_CODES_SQL = "SELECT * FROM diagnosis WHERE icd9code <> ''"

SCAN_PATIENT_SQL = "SELECT patientunitstayid, patienthealthsystemstayid, uniquepid FROM patient"

SCAN_DIAGNOSIS_SQL = "SELECT patientunitstayid, icd9code FROM diagnosis"
