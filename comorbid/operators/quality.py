"""Input checks and code reports: what the comorbidity build can and cannot read.

These jobs look at the raw inputs: blank and malformed code text, orphan diagnoses,
missing hospital stay ids, repeated deliveries, and which codes the rule set catches.
Counting is done on pre-aggregated rows (per unit stay and raw code) wherever the
diagnosis table would otherwise be joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comorbid.functions.classify import arm_condition, flag_mask, flag_names_from_mask, mask_has
from comorbid.functions.codes import normalized_code
from comorbid.functions.rules import ARMS, FLAG_BIT, FLAGS
from comorbid.operators.profile import MASK, STAY, UNIT, code_dictionary, drop_blank_codes
from comorbid.operators.sizing import broadcast_if_small
from comorbid.sources.tables import conform


def _names(spark, column: str, values) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def validate_clinical_inputs(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Eight named checks with the number of offending rows and the checked table's size.

    Schemas are checked first, so a missing column or a non-string code fails before any
    job runs.  Each table is scanned by one aggregate for its simple checks; repeated unit
    stays, orphans and repeated rows need one grouped aggregate each.
    """
    patient = conform(patient, "patient", ["patientunitstayid", "patienthealthsystemstayid",
                                           "uniquepid"])
    diagnosis = conform(diagnosis, "diagnosis")
    code = F.col("icd9code")

    def counted(table: DataFrame, name: str, **checks) -> DataFrame:
        """Rows failing each condition, and the table's size, from one scan."""
        sums = table.agg(F.count(F.lit(1)).alias("total_rows"),
                         *[F.sum(bad.cast("long")).alias(check) for check, bad in checks.items()])
        return sums.select("total_rows", F.inline(F.array(*[
            F.struct(F.lit(name).alias("table"), F.lit(check).alias("check"), F.col(check).alias("bad_rows"))
            for check in checks])))

    def grouped(bad_rows: DataFrame, name: str, check: str) -> DataFrame:
        return bad_rows.select(F.lit(None).cast("bigint").alias("total_rows"), F.lit(name).alias("table"),
                               F.lit(check).alias("check"), "bad_rows")

    repeated = (patient.groupBy(UNIT).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1)
                .agg(F.sum("n").alias("bad_rows")))
    known_units = patient.select(UNIT).where(F.col(UNIT).isNotNull()).distinct()
    orphans = (diagnosis.select(UNIT).where(F.col(UNIT).isNotNull())
               .join(known_units, UNIT, "left_anti")
               .agg(F.count(F.lit(1)).alias("bad_rows")))
    # rows minus distinct rows: every group of equal rows contributes its size minus one; counting starts
    # after the shuffle, as few rows are equal and a task would hold nearly all that it reads
    repeated_rows = (diagnosis.repartition("diagnosisid").groupBy(*diagnosis.columns).agg(F.count(F.lit(1)).alias("n"))
                     .agg(F.sum(F.col("n") - 1).alias("bad_rows")))
    rows = (counted(patient, "patient", patient_null_hospital_stay=F.col(STAY).isNull(),
                    patient_null_person=F.col("uniquepid").isNull())
            .union(counted(diagnosis, "diagnosis", diagnosis_null_unit_stay=F.col(UNIT).isNull(),
                           diagnosis_blank_code=code.isNull() | (code == ""),
                           diagnosis_code_list=F.coalesce(code.contains(","), F.lit(False))))
            .union(grouped(repeated, "patient", "patient_repeated_unit_stay"))
            .union(grouped(orphans, "diagnosis", "diagnosis_orphan"))
            .union(grouped(repeated_rows, "diagnosis", "diagnosis_repeated_row")))
    total = F.max("total_rows").over(Window.partitionBy("table"))  # eight rows
    return rows.select("check", F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows"),
                       total.cast("bigint").alias("total_rows"))


CODE_FORMS = ("null", "empty", "no_code", "padded", "list", "single")


def code_form(raw) -> F.Column:
    """The first matching shape of raw code text; only U+0020 counts as a space."""
    return (F.when(raw.isNull(), "null")
            .when(raw == "", "empty")
            .when(raw.rlike(r"^[, ]+\z"), "no_code")
            .when(raw.startswith(" ") | raw.endswith(" "), "padded")
            .when(raw.contains(","), "list")
            .otherwise("single"))


def code_quality_report(diagnosis: DataFrame) -> DataFrame:
    """Rows and share per code shape; all six shapes present."""
    conform(diagnosis, "diagnosis", ["icd9code"])
    counts = (diagnosis.select(code_form(F.col("icd9code")).alias("form"))
              .groupBy("form").agg(F.count(F.lit(1)).alias("rows")))
    forms = _names(diagnosis.sparkSession, "form", CODE_FORMS)
    out = forms.join(counts, "form", "left").na.fill(0, ["rows"])
    w = Window.partitionBy()
    total = F.sum("rows").over(w)
    return out.select("form", F.col("rows").cast("bigint"),
                      F.coalesce(F.try_divide(F.col("rows").cast("double"), total), F.lit(0.0))
                      .alias("share"))


def orphan_diagnoses(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Diagnosis rows naming a non-NULL unit stay that patient lacks; all columns kept."""
    units = patient.select(UNIT).where(F.col(UNIT).isNotNull()).distinct()
    return diagnosis.where(F.col(UNIT).isNotNull()).join(units, UNIT, "left_anti").select(
        *diagnosis.columns)


def usable_unit_stays(diagnosis: DataFrame) -> DataFrame:
    """Distinct unit stays with at least one usable code."""
    return (drop_blank_codes(diagnosis).select(UNIT).where(F.col(UNIT).isNotNull()).distinct())


def stays_without_diagnoses(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    return (patient.select(UNIT, STAY)
            .join(usable_unit_stays(diagnosis), UNIT, "left_anti"))


def duplicate_diagnoses(diagnosis: DataFrame) -> DataFrame:
    return (diagnosis.groupBy("diagnosisid").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def dedup_diagnoses(diagnosis: DataFrame) -> DataFrame:
    """One row per distinct diagnosis row; NULLs compare equal, any other difference keeps both.

    Equal rows have equal ids and are looked for after a shuffle by id only.  Before it, a task would
    hold nearly every row that it reads to find the few that repeat.
    """
    return diagnosis.repartition("diagnosisid").distinct()


def null_hospital_stay_patients(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    lost = (drop_blank_codes(diagnosis).where(F.col(UNIT).isNotNull())
            .groupBy(UNIT).agg(F.count(F.lit(1)).alias("lost_diagnoses")))
    return (patient.where(F.col(STAY).isNull()).select(UNIT, "uniquepid")
            .join(lost, UNIT, "left")
            .select(UNIT, "uniquepid",
                    F.coalesce(F.col("lost_diagnoses"), F.lit(0)).cast("bigint").alias("lost_diagnoses")))


def multi_unit_stays(patient: DataFrame) -> DataFrame:
    agg = (patient.where(F.col(STAY).isNotNull()).groupBy(STAY)
           .agg(F.count(F.lit(1)).alias("unit_stays"),
                F.countDistinct("uniquepid").alias("persons")))
    return agg.where(F.col("unit_stays") > 1)


# ---- code reports over linked diagnoses ---------------------------------------------------

def linked_code_counts(patient: DataFrame, diagnosis: DataFrame, *by: str) -> DataFrame:
    """Linked diagnosis rows counted per (raw code, hospital stay, extra keys).

    Diagnoses are first counted per (unit stay, raw code, keys), so a hot unit stay or code
    is collapsed map-side, then joined to patient once per group instead of once per row.
    """
    usable = drop_blank_codes(diagnosis).where(F.col(UNIT).isNotNull())
    per_unit = usable.groupBy(UNIT, "icd9code", *by).agg(F.count(F.lit(1)).alias("n"))
    return per_unit.join(patient.select(UNIT, STAY), UNIT, "inner").select(
        STAY, "icd9code", *by, "n")


def code_frequency(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    dictionary = broadcast_if_small(code_dictionary(diagnosis, "char5"))
    linked = linked_code_counts(patient, diagnosis).join(dictionary, "icd9code")
    return linked.groupBy("code").agg(F.sum("n").cast("bigint").alias("diagnoses"),
                                      F.countDistinct(STAY).alias("hospital_stays"))


def unmatched_codes_top(patient: DataFrame, diagnosis: DataFrame, k: int = 50) -> DataFrame:
    dictionary = broadcast_if_small(code_dictionary(diagnosis, "char5"))
    linked = linked_code_counts(patient, diagnosis).join(dictionary, "icd9code")
    counts = (linked.where(F.col(MASK) == 0).groupBy("code")
              .agg(F.sum("n").cast("bigint").alias("diagnoses")))
    top = counts.orderBy(F.col("diagnoses").desc(), F.col("code").asc()).limit(k)
    w = Window.orderBy(F.col("diagnoses").desc(), F.col("code").asc())
    return top.select("code", "diagnoses", F.row_number().over(w).cast("int").alias("rank"))


def with_both_readings(codes: DataFrame) -> DataFrame:
    """Rows with a raw code, plus its char5 and full codes and the flag masks of both."""
    char5, full = (normalized_code(F.col("icd9code"), mode) for mode in ("char5", "full"))
    return codes.select(*codes.columns, char5.alias("code"), flag_mask(char5).alias("mask_char5"),
                        full.alias("code_full"), flag_mask(full).alias("mask_full"))


def rule_flag_yield(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Per flag: linked diagnoses and distinct hospital stays it catches, in both modes."""
    dictionary = broadcast_if_small(with_both_readings(drop_blank_codes(diagnosis).select("icd9code").distinct()))
    linked = linked_code_counts(patient, diagnosis).join(dictionary, "icd9code")

    def per_mode(mask_col, suffix):
        hits = linked.select(STAY, "n", F.explode(flag_names_from_mask(F.col(mask_col))).alias("flag"))
        return hits.groupBy("flag").agg(
            F.sum("n").cast("bigint").alias(f"diagnoses_{suffix}"),
            F.countDistinct(STAY).alias(f"stays_{suffix}"))

    flags = _names(diagnosis.sparkSession, "flag", FLAGS)
    out = (flags.join(per_mode("mask_char5", "char5"), "flag", "left")
           .join(per_mode("mask_full", "full"), "flag", "left"))
    cols = ["diagnoses_char5", "diagnoses_full", "stays_char5", "stays_full"]
    return out.na.fill(0, cols).select("flag", *[F.col(c).cast("bigint") for c in cols])


def rule_arm_hits(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Linked diagnoses matched by each of the 243 rule arms (char5 codes).

    Arms are evaluated on distinct codes only; each code's linked row count is then summed
    per matching arm.
    """
    dictionary = broadcast_if_small(code_dictionary(diagnosis, "char5"))
    linked = linked_code_counts(patient, diagnosis).join(dictionary, "icd9code")
    per_code = linked.groupBy("code").agg(F.sum("n").alias("n"))
    code = F.col("code")
    hits = per_code.select("n", F.explode(F.array_compact(F.array(*[
        F.when(arm_condition(code, a), F.lit(i)) for i, a in enumerate(ARMS)
    ]))).alias("arm_index"))
    counts = hits.groupBy("arm_index").agg(F.sum("n").cast("bigint").alias("diagnoses"))
    arms = diagnosis.sparkSession.createDataFrame(
        [(i, a.flag, a.text) for i, a in enumerate(ARMS)], "arm_index int, flag string, arm string")
    return (arms.join(counts, "arm_index", "left")
            .select("flag", "arm", F.coalesce(F.col("diagnoses"), F.lit(0)).cast("bigint").alias("diagnoses")))


def classify_distinct_codes(diagnosis: DataFrame) -> DataFrame:
    """Code dictionary: every distinct usable raw code, both readings, their flags, its count."""
    counts = drop_blank_codes(diagnosis).groupBy("icd9code").agg(
        F.count(F.lit(1)).alias("diagnoses"))
    return with_both_readings(counts).select(
        "icd9code", "code", "code_full",
        F.array_sort(flag_names_from_mask(F.col("mask_char5"))).alias("flags"),
        F.array_sort(flag_names_from_mask(F.col("mask_full"))).alias("flags_full"),
        F.col("diagnoses").cast("bigint"))


def flag_split(patient: DataFrame, diagnosis: DataFrame, key: str, key_expr) -> DataFrame:
    """Linked rows setting each flag, counted per derived key (priority, category...)."""
    usable = drop_blank_codes(diagnosis).where(F.col(UNIT).isNotNull())
    per_unit = (usable.select(UNIT, "icd9code", key_expr.alias(key))
                .groupBy(UNIT, "icd9code", key).agg(F.count(F.lit(1)).alias("n")))
    dictionary = broadcast_if_small(code_dictionary(diagnosis, "char5"))
    linked = (per_unit.join(patient.select(UNIT), UNIT, "inner")
              .join(dictionary, "icd9code").where(F.col(MASK) != 0))
    per_key = linked.groupBy(key, MASK).agg(F.sum("n").alias("n"))
    hits = per_key.select(key, "n", F.explode(flag_names_from_mask(F.col(MASK))).alias("flag"))
    return hits.groupBy("flag", key).agg(F.sum("n").cast("bigint").alias("diagnoses"))


def priority_mix_by_flag(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    p = F.btrim(F.col("diagnosispriority"), F.lit(" "))
    priority = F.when(p.isNull() | (p == ""), "unknown").otherwise(p)
    return flag_split(patient, diagnosis, "priority", priority).select("flag", "priority", "diagnoses")


def flag_by_diagnosis_category(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    c = F.lower(F.trim(F.substring_index(F.col("diagnosisstring"), "|", 1)))
    category = F.when(c.isNull() | (c == ""), "unknown").otherwise(c)
    return flag_split(patient, diagnosis, "category", category).select("category", "flag", "diagnoses")


def discharge_active_share(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    a = F.lower(F.trim(F.col("activeupondischarge")))
    state = F.when(a == "true", "active").when(a == "false", "inactive").otherwise("unknown")
    split = flag_split(patient, diagnosis, "state", state)
    agg = split.groupBy("flag").agg(
        F.sum(F.when(F.col("state") != "unknown", F.col("diagnoses")).otherwise(0)).cast("bigint").alias("known"),
        F.sum(F.when(F.col("state") == "active", F.col("diagnoses")).otherwise(0)).cast("bigint").alias("active"))
    return agg.select("flag", "known", "active",
                      F.try_divide(F.col("active").cast("double"), F.col("known").cast("double")).alias("share"))


def hospital_profile_coverage(patient: DataFrame, diagnosis: DataFrame, hospital: DataFrame,
                              stay_masks: DataFrame) -> DataFrame:
    """Per hospital: unit stays, those with a usable code, those with any comorbidity."""
    coded = usable_unit_stays(diagnosis).withColumn("_coded", F.lit(1))
    rows = (patient.select(UNIT, STAY, "hospitalid")
            .join(coded, UNIT, "left")
            .join(stay_masks, STAY, "left"))
    agg = rows.groupBy("hospitalid").agg(
        F.count(F.lit(1)).alias("unit_stays"),
        F.count("_coded").alias("coded"),
        F.sum(mask_has(F.col(MASK), (1 << len(FLAG_BIT)) - 1).cast("long")).cast("bigint").alias("with_any"))
    regions = broadcast_if_small(hospital.select("hospitalid", "region"))
    return agg.join(regions, "hospitalid", "left").select(
        "hospitalid", "region", "unit_stays", "coded", "with_any")




# ---- SQL statements of the same results (DuckDB dialect, tables as views) ----------------

CODE_QUALITY_REPORT_SQL = """
WITH forms AS (SELECT * FROM (VALUES ('null'), ('empty'), ('no_code'), ('padded'), ('list'),
                                     ('single')) t(form)),
shaped AS (
  SELECT CASE WHEN icd9code IS NULL THEN 'null'
              WHEN icd9code = '' THEN 'empty'
              WHEN regexp_full_match(icd9code, '[, ]+') THEN 'no_code'
              WHEN starts_with(icd9code, ' ') OR ends_with(icd9code, ' ') THEN 'padded'
              WHEN contains(icd9code, ',') THEN 'list'
              ELSE 'single' END AS form
  FROM diagnosis),
counts AS (SELECT form, COUNT(*) AS n FROM shaped GROUP BY form)
SELECT f.form, CAST(COALESCE(c.n, 0) AS BIGINT) AS rows,
       COALESCE(COALESCE(c.n, 0) / NULLIF((SELECT COUNT(*) FROM diagnosis), 0), 0.0) AS share
FROM forms f LEFT JOIN counts c USING (form)"""

ORPHAN_DIAGNOSES_SQL = """
SELECT d.* FROM diagnosis d
WHERE d.patientunitstayid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patient p WHERE p.patientunitstayid = d.patientunitstayid)"""

STAYS_WITHOUT_DIAGNOSES_SQL = """
SELECT p.patientunitstayid, p.patienthealthsystemstayid FROM patient p
WHERE NOT EXISTS (SELECT 1 FROM diagnosis d WHERE d.patientunitstayid = p.patientunitstayid
                  AND d.icd9code <> '')"""

DUPLICATE_DIAGNOSES_SQL = """
SELECT diagnosisid, COUNT(*) AS copies FROM diagnosis GROUP BY diagnosisid HAVING COUNT(*) > 1"""

DEDUP_DIAGNOSES_SQL = "SELECT DISTINCT * FROM diagnosis"

NULL_HOSPITAL_STAY_PATIENTS_SQL = """
SELECT p.patientunitstayid, p.uniquepid,
       (SELECT COUNT(*) FROM diagnosis d WHERE d.patientunitstayid = p.patientunitstayid
          AND d.icd9code <> '') AS lost_diagnoses
FROM patient p WHERE p.patienthealthsystemstayid IS NULL"""

MULTI_UNIT_STAYS_SQL = """
SELECT patienthealthsystemstayid, COUNT(*) AS unit_stays, COUNT(DISTINCT uniquepid) AS persons
FROM patient WHERE patienthealthsystemstayid IS NOT NULL
GROUP BY patienthealthsystemstayid HAVING COUNT(*) > 1"""

VALIDATE_CLINICAL_INPUTS_SQL = """
WITH pt AS (SELECT COUNT(*) AS n FROM patient), dt AS (SELECT COUNT(*) AS n FROM diagnosis)
SELECT 'patient_null_hospital_stay' AS "check",
       (SELECT COUNT(*) FROM patient WHERE patienthealthsystemstayid IS NULL) AS bad_rows,
       (SELECT n FROM pt) AS total_rows
UNION ALL SELECT 'patient_null_person', (SELECT COUNT(*) FROM patient WHERE uniquepid IS NULL),
       (SELECT n FROM pt)
UNION ALL SELECT 'patient_repeated_unit_stay',
       (SELECT COALESCE(SUM(c), 0) FROM (SELECT COUNT(*) AS c FROM patient
                                          GROUP BY patientunitstayid HAVING COUNT(*) > 1)),
       (SELECT n FROM pt)
UNION ALL SELECT 'diagnosis_null_unit_stay',
       (SELECT COUNT(*) FROM diagnosis WHERE patientunitstayid IS NULL), (SELECT n FROM dt)
UNION ALL SELECT 'diagnosis_orphan',
       (SELECT COUNT(*) FROM diagnosis d WHERE d.patientunitstayid IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM patient p WHERE p.patientunitstayid = d.patientunitstayid)),
       (SELECT n FROM dt)
UNION ALL SELECT 'diagnosis_blank_code',
       (SELECT COUNT(*) FROM diagnosis WHERE icd9code IS NULL OR icd9code = ''), (SELECT n FROM dt)
UNION ALL SELECT 'diagnosis_code_list',
       (SELECT COUNT(*) FROM diagnosis WHERE contains(icd9code, ',')), (SELECT n FROM dt)
UNION ALL SELECT 'diagnosis_repeated_row',
       (SELECT n FROM dt) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM diagnosis)),
       (SELECT n FROM dt)"""

CODE_FREQUENCY_SQL = """
WITH linked AS (
  SELECT p.patienthealthsystemstayid, {code} AS code
  FROM diagnosis d JOIN patient p ON d.patientunitstayid = p.patientunitstayid
  WHERE d.icd9code <> '')
SELECT code, COUNT(*) AS diagnoses, COUNT(DISTINCT patienthealthsystemstayid) AS hospital_stays
FROM linked GROUP BY code"""
