"""Stored results: profile snapshots, full rebuilds and incremental updates.

A stored table is a Parquet folder with a subfolder for each version.  A full rebuild replaces
the whole folder by version 0.  An update writes just the new rows of the keys that changed, as
a later version; readers take each key's rows from its newest version.  Files of earlier
versions are never touched, so an update costs what it changes, and one that stopped halfway is
repeated by writing its version again.  ``compact`` merges the versions into a new table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comorbid.operators.changes import (
    affected_unit_stays,
    apply_diagnosis_changes,
    usable_changes,
)
from comorbid.operators.changes import MERGED_DIAGNOSIS_SQL
from comorbid.operators.profile import LINKED_SQL, STAY, UNIT, comorbidity_profile
from comorbid.sources.tables import conform

VERSION = "version"


class TargetIsInputError(ValueError):
    """The target of a write is one of the job's inputs."""


def _norm(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("file:"):
        p = p[len("file:"):]
    return os.path.normpath(p) if "://" not in p else p


def check_target(target: str, inputs) -> None:
    """Refuse a target that is, contains or lies inside one of the inputs."""
    t = _norm(target)
    for i in inputs or ():
        s = _norm(i)
        if t == s or t.startswith(s + "/") or s.startswith(t + "/"):
            raise TargetIsInputError(f"target {target!r} overlaps input {i!r}")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as version 0; with mode ``overwrite``, nothing of an earlier table remains.

    The option keeps that so in sessions that overwrite only the partitions written.
    """
    (df.withColumn(VERSION, F.lit(0)).write.mode(mode)
     .option("partitionOverwriteMode", "static").partitionBy(VERSION).parquet(path))


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write the rows of changed keys as a later version, replacing what a stopped run left of it."""
    df.write.mode("overwrite").parquet(f"{path}/{VERSION}={version}")


def next_version(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).agg(F.max(VERSION)).first()[0] + 1


def read_table_at(spark: SparkSession, path: str, key: str, before: int | None = None) -> DataFrame:
    """Each key's rows from its newest version, or its newest one below ``before``.

    Rows without a key exist in version 0 only.
    """
    rows = spark.read.parquet(path)
    if before is not None:
        rows = rows.where(F.col(VERSION) < before)
    later = rows.where(F.col(VERSION) > 0)
    newest = later.groupBy(key).agg(F.max(VERSION).alias("_newest"))
    base = rows.where(F.col(VERSION) == 0).join(newest, key, "left_anti")
    current = later.join(newest, key).where(F.col(VERSION) == F.col("_newest")).drop("_newest")
    return base.unionByName(current).select(*[c for c in rows.columns if c != VERSION])


def compact(spark: SparkSession, path: str, key: str, target: str) -> None:
    """Write the newest rows of a stored table as a new table at ``target``."""
    check_target(target, [path])
    write_table(read_table_at(spark, path, key), target)


# ---- the comorbidity profile --------------------------------------------------------------

def materialize_profile(patient: DataFrame, diagnosis: DataFrame, target: str,
                        inputs=(), mode: str = "char5") -> DataFrame:
    """Write the profile as a new snapshot at ``target`` and return it read back.

    Fails if ``target`` already exists or overlaps an input, before anything is written.
    """
    check_target(target, inputs)
    profile = comorbidity_profile(patient, diagnosis, mode, ordered=False)
    write_table(profile, target)
    return read_table_at(patient.sparkSession, target, STAY)


def rebuild_profile(patient: DataFrame, diagnosis: DataFrame, target: str,
                    inputs=(), mode: str = "char5") -> DataFrame:
    """Recompute the whole profile and replace whatever ``target`` held.

    Inputs are checked (schemas, target not an input) before the target is touched.  The
    write is a full overwrite, so a rerun after a failure or a stop ends in the same rows.
    """
    check_target(target, inputs)
    conform(patient, "patient", ["patientunitstayid", "patienthealthsystemstayid", "uniquepid"])
    conform(diagnosis, "diagnosis", ["patientunitstayid", "icd9code"])
    profile = comorbidity_profile(patient, diagnosis, mode, ordered=False)
    write_table(profile, target, mode="overwrite")
    return read_table_at(patient.sparkSession, target, STAY)


def refresh_profile_for_units(patient: DataFrame, diagnosis: DataFrame, units: DataFrame,
                              target: str, version: int, mode: str = "char5") -> None:
    """Compute the profile of the hospital stays of ``units`` anew and store it as ``version``.

    Stored rows of other hospital stays are not rewritten.
    """
    stays = (patient.select(UNIT, STAY).join(units, UNIT)
             .where(F.col(STAY).isNotNull()).select(STAY).distinct())
    # Diagnoses of other stays drop out once they are pooled, when there is far less to shuffle.
    write_version(comorbidity_profile(patient.join(stays, STAY, "left_semi"), diagnosis, mode, ordered=False), target, version)


def incremental_profile_refresh(patient: DataFrame, diagnosis: DataFrame, changes: DataFrame,
                                target: str, merged_target: str, inputs=(),
                                mode: str = "char5") -> DataFrame:
    """Merge the change feed, store the merged diagnosis table, refresh affected stays.

    ``target`` must hold a profile built by ``rebuild_profile`` over ``patient`` and
    ``diagnosis``.  Affected hospital stays are those of unit stays on the old or new image
    of any valid change.  Returns the stored profile read back.
    """
    spark = patient.sparkSession
    check_target(merged_target, inputs)
    apply_diagnosis_changes(diagnosis, changes).write.mode("overwrite").parquet(merged_target)
    merged = conform(spark.read.parquet(merged_target), "diagnosis")
    units = affected_unit_stays(diagnosis, usable_changes(changes))
    refresh_profile_for_units(patient, merged, units, target, next_version(spark, target), mode)
    return read_table_at(spark, target, STAY)


def store_diagnosis_changes(diagnosis: DataFrame, changes: DataFrame, target: str,
                            inputs=()) -> DataFrame:
    """Write the merged diagnosis table to ``target`` (full overwrite) and read it back."""
    check_target(target, inputs)
    apply_diagnosis_changes(diagnosis, changes).write.mode("overwrite").parquet(target)
    return conform(diagnosis.sparkSession.read.parquet(target), "diagnosis")


def store_late_changes(late: DataFrame, target: str) -> DataFrame:
    late.write.mode("errorifexists").parquet(target)
    return late.sparkSession.read.parquet(target)


# ---- SQL statements of the same results (DuckDB dialect, tables as views) ----------------
# Placeholders are filled by ``comorbid.functions.sqltext.render``.

PROFILE_AFTER_CHANGES_SQL = (
    "WITH" + MERGED_DIAGNOSIS_SQL + ","
    + LINKED_SQL.replace("FROM diagnosis d", "FROM merged d") + """
SELECT p.uniquepid, p.patienthealthsystemstayid, {indicators}
FROM patient p LEFT JOIN pooled g ON p.patienthealthsystemstayid = g.patienthealthsystemstayid""")
