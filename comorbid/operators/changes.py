"""The diagnosis change feed: validation, merging into the diagnosis table, arrival lag.

A change carries the full new image of a diagnosis row, an operation (insert, update or
delete), the event time ``changed_at`` and the feed arrival time ``arrived_at``.  Merging is
order-free: per diagnosis the change with the latest ``changed_at`` wins, ties going to the
larger ``change_seq``.  The diagnosis table and its changes are shuffled once, together, and the
winner is picked where they meet, so applying the same change twice gives the same result.
Picking it before the shuffle too would sort every whole row for the few that have a rival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comorbid.sources.tables import CHANGES_SCHEMA, DIAGNOSIS_SCHEMA, conform

OPS = ("insert", "update", "delete")
DIAGNOSIS_COLUMNS = DIAGNOSIS_SCHEMA.fieldNames()
CHANGE_COLUMNS = CHANGES_SCHEMA.fieldNames()
LATE_SECONDS = 3600


def normalized_op() -> F.Column:
    return F.lower(F.trim(F.col("op")))


def is_valid_change() -> F.Column:
    return normalized_op().isin(*OPS) & F.col("diagnosisid").isNotNull()


def quarantine_reason() -> F.Column:
    return (F.when(F.col("diagnosisid").isNull() & ~normalized_op().isin(*OPS),
                   "unknown op and null diagnosisid")
            .when(F.col("diagnosisid").isNull(), "null diagnosisid")
            .when(~normalized_op().isin(*OPS) | F.col("op").isNull(), "unknown op"))


def usable_changes(changes: DataFrame) -> DataFrame:
    """Valid changes with the op trimmed and lower-cased; repeated deliveries are kept."""
    return conform(changes, "diagnosis_changes").where(is_valid_change()).withColumn("op", normalized_op())


def valid_changes(changes: DataFrame) -> DataFrame:
    """One row per valid change_seq, op trimmed and lower-cased, other columns unchanged.

    Rows equal in ``change_seq`` are copies, so keeping any one of them is exact.
    """
    return usable_changes(changes).dropDuplicates(["change_seq"]).select(*CHANGE_COLUMNS)


def quarantined_changes(changes: DataFrame) -> DataFrame:
    """Unusable changes (unknown op or NULL diagnosisid), one per change_seq, with the reason."""
    changes = conform(changes, "diagnosis_changes")
    return (changes.where(~F.coalesce(is_valid_change(), F.lit(False)))
            .dropDuplicates(["change_seq"])
            .select(*CHANGE_COLUMNS, quarantine_reason().alias("reason")))


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per diagnosisid, the change with the latest changed_at (ties: larger change_seq)."""
    image = F.struct(*[F.col(c) for c in CHANGE_COLUMNS])
    order = F.struct(F.col("changed_at"), F.col("change_seq"))
    return (changes.repartition("diagnosisid").groupBy("diagnosisid").agg(F.max_by(image, order).alias("w"))
            .select("w.*"))


def latest_rows(rows: DataFrame, columns=DIAGNOSIS_COLUMNS) -> DataFrame:
    """The current diagnoses among ``rows``, one per diagnosisid, with the given columns.

    ``rows`` are diagnoses and images of changes.  Those of changes have ``changed``, ``changed_at``
    and ``change_seq``; ``deleted`` marks deletes.
    """
    image, order = ["deleted", *(c for c in columns if c != "diagnosisid")], ["changed", "changed_at", "change_seq"]
    latest = (rows.select("diagnosisid", *image, *order).repartition("diagnosisid")
              .groupBy("diagnosisid").agg(F.max_by(F.struct(*image), F.struct(*order)).alias("w")))
    return latest.where(~F.col("w.deleted")).select("diagnosisid", "w.*").select(*columns)


def apply_diagnosis_changes(diagnosis: DataFrame, changes: DataFrame) -> DataFrame:
    """The current diagnosis table: one row per remaining diagnosisid."""
    base = conform(diagnosis, "diagnosis").select(
        *DIAGNOSIS_COLUMNS, F.lit(False).alias("deleted"), F.lit(False).alias("changed"),
        F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("bigint").alias("change_seq"))
    images = usable_changes(changes).select(
        *DIAGNOSIS_COLUMNS, (F.col("op") == "delete").alias("deleted"), F.lit(True).alias("changed"), "changed_at", "change_seq")
    return latest_rows(base.unionByName(images))


def affected_unit_stays(diagnosis: DataFrame, valid: DataFrame) -> DataFrame:
    """Unit stays on the old (current table) or new image of any valid change."""
    ids = valid.select("diagnosisid").distinct()
    old = (conform(diagnosis, "diagnosis", ["diagnosisid", "patientunitstayid"])
           .join(ids, "diagnosisid").select("patientunitstayid"))
    new = valid.select("patientunitstayid")
    return old.unionByName(new).where(F.col("patientunitstayid").isNotNull()).distinct()


def lag_micros() -> F.Column:
    return F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("changed_at"))


def lag_whole_seconds() -> F.Column:
    """arrived_at minus changed_at in whole seconds, rounded down."""
    return F.floor(lag_micros() / F.lit(1_000_000)).cast("bigint")


def utc_day(ts: F.Column) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def late_changes(valid: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Valid changes that arrived more than ``late_seconds`` after they happened."""
    return (valid.where(lag_micros() > F.lit(late_seconds * 1_000_000))
            .select("change_seq", "diagnosisid", "changed_at", "arrived_at",
                    lag_whole_seconds().alias("lag_seconds")))


def change_arrival_lag_daily(valid: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    lag = lag_whole_seconds()
    return (valid.select(utc_day(F.col("changed_at")).alias("day"), lag.alias("lag"),
                         (lag_micros() > F.lit(late_seconds * 1_000_000)).alias("is_late"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.sum(F.col("is_late").cast("long")).cast("bigint").alias("late"),
                 F.max("lag").alias("max_lag_seconds")))


# ---- SQL statements of the same results (DuckDB dialect, tables as views) ----------------

VALID_CHANGES_SQL = """
valid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, lower(trim(c.op)) AS op_n,
           row_number() OVER (PARTITION BY change_seq ORDER BY change_seq) AS rn
    FROM diagnosis_changes c
    WHERE lower(trim(op)) IN ('insert', 'update', 'delete') AND diagnosisid IS NOT NULL)
  WHERE rn = 1)"""

INGEST_CHANGE_FEED_SQL = "WITH" + VALID_CHANGES_SQL + """
SELECT change_seq, op_n AS op, diagnosisid, patientunitstayid, activeupondischarge,
       diagnosisoffset, diagnosisstring, icd9code, diagnosispriority, changed_at, arrived_at
FROM valid"""

MERGED_DIAGNOSIS_SQL = VALID_CHANGES_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY diagnosisid
                               ORDER BY changed_at DESC, change_seq DESC) AS r
  FROM valid),
winners AS (SELECT * FROM ranked WHERE r = 1),
base AS (SELECT DISTINCT * FROM diagnosis),
merged AS (
  SELECT b.* FROM base b
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.diagnosisid = b.diagnosisid)
  UNION ALL
  SELECT diagnosisid, patientunitstayid, activeupondischarge, diagnosisoffset, diagnosisstring,
         icd9code, diagnosispriority
  FROM winners WHERE op_n <> 'delete')"""

APPLY_DIAGNOSIS_CHANGES_SQL = "WITH" + MERGED_DIAGNOSIS_SQL + "\nSELECT * FROM merged"

LATE_CHANGE_QUARANTINE_SQL = "WITH" + VALID_CHANGES_SQL + """
SELECT change_seq, diagnosisid, changed_at, arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM valid WHERE epoch_us(arrived_at) - epoch_us(changed_at) > 3600000000"""

CHANGE_ARRIVAL_LAG_DAILY_SQL = "WITH" + VALID_CHANGES_SQL + """,
lagged AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(changed_at) / 86400000000) AS INTEGER) AS day,
         CAST(floor((epoch_us(arrived_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS lag,
         epoch_us(arrived_at) - epoch_us(changed_at) > 3600000000 AS is_late
  FROM valid)
SELECT day, COUNT(*) AS changes, CAST(SUM(CASE WHEN is_late THEN 1 ELSE 0 END) AS BIGINT) AS late,
       MAX(lag) AS max_lag_seconds
FROM lagged GROUP BY day"""
