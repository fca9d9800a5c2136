"""Streaming jobs on how charts are revised: editing sessions and withdrawn comorbidities.

``stream_edit_sessions`` keeps its sessions in the state of a session window.  The state is never
dropped, so a late change still joins the sessions it falls between.

``stream_withdrawn_comorbidities`` keeps a log of all changes.  A batch looks up which hospital stays
its changes ever touched and works out their history anew, which corrects alerts that late changes
disprove.  Log and alerts have a version for each batch, and a batch reads no later ones, so one
that is repeated after a stop leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comorbid.operators.changes import VALID_CHANGES_SQL, valid_changes
from comorbid.operators.history import indicator_periods, stay_version_masks
from comorbid.operators.profile import STAY, UNIT
from comorbid.plans.store import VERSION, read_table_at, write_version
from comorbid.sources.tables import CHANGES_SCHEMA
from comorbid.streaming.feed import ID, _start, _start_empty, valid_change_stream

#: A session goes on while changes follow within this time: half an hour, itself excluded.
SESSION_GAP = "29 minutes 59 seconds 999 milliseconds 999 microseconds"
#: Hours that a comorbidity must stay away to be reported.
ALERT_HOURS = 24
_ALERTS = f"{STAY} bigint, indicator string, withdrawn_at timestamp, back_at timestamp"


def edit_sessions(changes: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Runs of changes to one unit stay's diagnoses, each within ``SESSION_GAP`` of the one before.

    A change without a unit stay belongs to that of the diagnosis it changes.
    """
    charted = diagnosis.where(F.col(UNIT).isNotNull()).groupBy(ID).agg(F.min(UNIT).alias("charted_in"))
    edits = valid_change_stream(changes).select("change_seq", ID, UNIT, "changed_at").dropDuplicates(["change_seq"])
    placed = edits.join(charted, ID, "left").withColumn(UNIT, F.coalesce(UNIT, "charted_in")).where(F.col(UNIT).isNotNull())
    sessions = placed.groupBy(UNIT, F.session_window("changed_at", SESSION_GAP)).agg(
        F.min("changed_at").alias("session_start"), F.max("changed_at").alias("session_end"),
        F.count("change_seq").alias("changes"), F.size(F.collect_set(ID)).cast("long").alias("diagnoses"))
    return sessions.select(UNIT, "session_start", "session_end", "changes", "diagnoses")


def stream_edit_sessions(changes: DataFrame, diagnosis: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep ``target`` equal to the sessions of the changes streamed so far."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return _start(edit_sessions(changes, diagnosis), sink, checkpoint, "complete", available_now, None)


def absences(masks: DataFrame) -> DataFrame:
    """When stays stopped having a comorbidity that they had, and when it came back, if ever.

    ``masks`` has the rows of ``stay_version_masks``.
    """
    periods = indicator_periods(masks, hierarchies=False)
    in_time = Window.partitionBy(STAY, "indicator").orderBy("period")
    return (periods.withColumn("back_at", F.lead("valid_from").over(in_time)).where("valid_to is not null")
            .select(STAY, "indicator", F.col("valid_to").alias("withdrawn_at"), "back_at"))


def _touched(patient: DataFrame, diagnosis: DataFrame, log: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Patient rows of the hospital stays that the batch's diagnoses were ever charted in, with all their diagnoses and changes."""
    charted = diagnosis.select(ID, UNIT).union(log.select(ID, UNIT)).where(F.col(UNIT).isNotNull())
    units = charted.join(batch.select(ID).distinct(), ID, "left_semi").select(UNIT)
    stays = patient.join(units, UNIT, "left_semi").select(STAY).distinct()
    patients = patient.join(stays, STAY, "left_semi")
    ids = charted.join(patients.select(UNIT), UNIT, "left_semi").select(ID).distinct()
    return patients, diagnosis.join(ids, ID, "left_semi"), log.join(ids, ID, "left_semi")


def stream_withdrawn_comorbidities(changes: DataFrame, patient: DataFrame, diagnosis: DataFrame, folder: str,
                                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the absences of comorbidities below ``folder`` current; ``read_withdrawn_comorbidities`` reads them."""
    spark = patient.sparkSession
    log_path, alerts_path = f"{folder}/changes", f"{folder}/absences"
    _start_empty(spark.createDataFrame([], CHANGES_SCHEMA), log_path)
    _start_empty(spark.createDataFrame([], _ALERTS), alerts_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        write_version(valid_changes(batch), log_path, version)
        log = spark.read.parquet(log_path).where(F.col(VERSION) <= version)
        new = log.where(F.col(VERSION) == version)
        patients, diagnoses, edits = _touched(patient, diagnosis, log.drop(VERSION), new)
        found = absences(stay_version_masks(patients, diagnoses, edits))
        # A row for every stay looked at, so that alerts which no longer hold are replaced by none.
        stays = patients.select(STAY).where(F.col(STAY).isNotNull()).distinct()
        write_version(stays.join(found, STAY, "left"), alerts_path, version)

    return _start(changes, sink, checkpoint, "append", available_now, None)


def read_withdrawn_comorbidities(spark: SparkSession, folder: str, hours: int = ALERT_HOURS) -> DataFrame:
    """Comorbidities withdrawn for at least ``hours``; those still away count up to the latest change."""
    latest = spark.read.parquet(f"{folder}/changes").agg(F.max("changed_at").alias("latest"))
    rows = read_table_at(spark, f"{folder}/absences", STAY).where("withdrawn_at is not null").crossJoin(F.broadcast(latest))
    away = F.unix_micros(F.coalesce("back_at", "latest")) - F.unix_micros("withdrawn_at")
    return rows.where(away >= hours * 3_600_000_000).select(STAY, "indicator", "withdrawn_at")


# ---- SQL statement of the same result (DuckDB dialect, tables as views) -------------------

STREAM_EDIT_SESSIONS_SQL = "WITH" + VALID_CHANGES_SQL + """,
placed AS (
  SELECT v.change_seq, v.diagnosisid, v.changed_at, coalesce(v.patientunitstayid, d.patientunitstayid) AS unit
  FROM valid v LEFT JOIN (SELECT DISTINCT diagnosisid, patientunitstayid FROM diagnosis) d ON v.diagnosisid = d.diagnosisid
  WHERE unit IS NOT NULL),
timed AS (
  SELECT *, changed_at < lag(changed_at) OVER (PARTITION BY unit ORDER BY changed_at, change_seq) + INTERVAL 30 MINUTE AS goes_on
  FROM placed),
numbered AS (
  SELECT *, count_if(goes_on IS NOT TRUE) OVER (PARTITION BY unit ORDER BY changed_at, change_seq) AS session FROM timed)
SELECT unit, min(changed_at), max(changed_at), count(*), count(DISTINCT diagnosisid) FROM numbered GROUP BY unit, session"""
