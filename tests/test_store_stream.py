"""Stored profiles, incremental refresh and streaming jobs, checked against batch results."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from comorbid import jobs
from comorbid.operators import changes as C
from comorbid.operators import profile as P
from comorbid.plans import store as S
from comorbid.sources.tables import load
from comorbid.streaming import feed


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return (folder, load(spark, folder, "patient"), load(spark, folder, "diagnosis"),
            load(spark, folder, "diagnosis_changes"))


def test_rebuild_is_repeatable_and_replaces(spark, inputs, scratch):
    folder, patient, diagnosis, _ = inputs
    target = f"{scratch}/profile"
    expected = _bag(P.comorbidity_profile(patient, diagnosis))
    assert _bag(S.rebuild_profile(patient, diagnosis, target, [folder])) == expected
    assert _bag(S.rebuild_profile(patient, diagnosis, target, [folder])) == expected


def test_rebuild_from_fewer_rows_leaves_only_theirs(spark, inputs, scratch):
    folder, patient, diagnosis, _ = inputs
    target, fewer = f"{scratch}/profile", patient.limit(5).persist()
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        S.rebuild_profile(patient, diagnosis, target, [folder])
        assert S.rebuild_profile(fewer, diagnosis, target, [folder]).count() == 5
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        fewer.unpersist()


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_update_writes_only_affected_stays(spark, inputs, scratch):
    folder, patient, diagnosis, changes = inputs
    target = f"{scratch}/profile"
    S.rebuild_profile(patient, diagnosis, target, [folder])
    before = _files(target)
    one = C.valid_changes(changes).join(patient.where(f"{P.STAY} is not null"), P.UNIT, "left_semi").select(*changes.columns).limit(1)
    one = spark.createDataFrame(one.collect(), changes.schema)
    got = S.incremental_profile_refresh(patient, diagnosis, one, target, f"{scratch}/merged", [folder])
    assert before.items() <= _files(target).items()
    stays = patient.join(C.affected_unit_stays(diagnosis, one), P.UNIT).select(P.STAY).distinct()
    written = spark.read.parquet(f"{target}/version=1").select(P.STAY).distinct()
    assert _bag(written) == _bag(stays)
    assert _bag(got) == _bag(P.comorbidity_profile(patient, C.apply_diagnosis_changes(diagnosis, one)))
    S.compact(spark, target, P.STAY, f"{scratch}/compact")
    assert _bag(S.read_table_at(spark, f"{scratch}/compact", P.STAY)) == _bag(got)


def test_profile_stream_stopped_between_merge_and_refresh(spark, inputs, scratch, monkeypatch):
    folder, patient, diagnosis, changes = inputs
    parts = _split_feed(spark, changes, f"{scratch}/parts", 2)
    _stage(spark, parts, f"{scratch}/incoming", 2)
    args = (patient, diagnosis, f"{scratch}/table", f"{scratch}/profile", f"{scratch}/ckpt")
    S.rebuild_profile(patient, diagnosis, f"{scratch}/profile", [folder])

    def run():
        source = feed.read_change_stream(spark, f"{scratch}/incoming/*", max_files_per_trigger=1)
        feed.stream_profile_updates(source, *args).awaitTermination()

    def stop(*_):
        raise RuntimeError("stopped before the refresh")

    with monkeypatch.context() as patch:
        patch.setattr(feed, "refresh_profile_for_units", stop)
        with pytest.raises(Exception, match="stopped before the refresh"):
            run()
    run()
    merged = C.apply_diagnosis_changes(diagnosis, changes)
    assert _bag(S.read_table_at(spark, f"{scratch}/profile", P.STAY)) == _bag(P.comorbidity_profile(patient, merged))


def test_streams_read_a_folder_like_a_file(spark, inputs, scratch):
    """One file, or many with the newest read first, give the same results."""
    folder, patient, diagnosis, changes = inputs
    tables = Path(scratch, "tables")
    tables.mkdir()
    for name in ("patient", "diagnosis"):
        (tables / f"{name}.parquet").symlink_to(f"{folder}/{name}.parquet")
    parts = _split_feed(spark, changes, f"{scratch}/parts", 4)
    (tables / "diagnosis_changes.parquet").mkdir()
    for age, part in enumerate(parts):
        file = next(Path(part).glob("*.parquet"))
        moved = shutil.copy(file, tables / "diagnosis_changes.parquet" / f"part-{age}.parquet")
        os.utime(moved, (1_700_000_000 - age * 1000,) * 2)
    for job in (jobs.stream_hourly_change_counts, jobs.stream_first_onset, jobs.stream_diagnosis_changes):
        assert _bag(job(spark, str(tables))) == _bag(job(spark, folder)), job.__name__
    assert jobs.stream_watermarked_counts(spark, str(tables)).count() > 0
    again = f"{scratch}/again"
    first = _bag(jobs.stream_hourly_change_counts(spark, str(tables), again))
    assert _bag(jobs.stream_hourly_change_counts(spark, str(tables), again)) == first


def test_snapshot_is_fixed_and_target_must_not_be_input(spark, inputs, scratch):
    folder, patient, diagnosis, _ = inputs
    snap = S.materialize_profile(patient, diagnosis, f"{scratch}/snap", [folder])
    before = _bag(snap)
    fewer = diagnosis.where(F.col("diagnosisid") % 2 == 0)  # a changed input for the check
    P.comorbidity_profile(patient, fewer).count()
    assert _bag(S.read_table_at(spark, f"{scratch}/snap", P.STAY)) == before
    with pytest.raises(S.TargetIsInputError):
        S.rebuild_profile(patient, diagnosis, f"{folder}/patient.parquet", [f"{folder}/patient.parquet"])


def test_incremental_refresh_equals_full_rebuild(spark, inputs, scratch):
    folder, patient, diagnosis, changes = inputs
    S.rebuild_profile(patient, diagnosis, f"{scratch}/profile", [folder])
    got = S.incremental_profile_refresh(patient, diagnosis, changes, f"{scratch}/profile",
                                        f"{scratch}/merged", [folder])
    merged = C.apply_diagnosis_changes(diagnosis, changes)
    assert _bag(got) == _bag(P.comorbidity_profile(patient, merged))


def _split_feed(spark, changes, folder, parts=3):
    """Write the feed as files in arrival order, so a stream sees several batches."""
    ordered = changes.withColumn("_q", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("arrived_at", "change_seq")))
    for q in range(1, parts + 1):
        (ordered.where(F.col("_q") == q).drop("_q").coalesce(1).write
         .parquet(f"{folder}/part{q}"))
    return [f"{folder}/part{q}" for q in range(1, parts + 1)]


def _stage(spark, parts, stream_dir, upto):
    for i, p in enumerate(parts[:upto]):
        df = spark.read.parquet(p)
        df.coalesce(1).write.mode("overwrite").parquet(f"{stream_dir}/f{i}")


def test_stream_merge_survives_restart(spark, inputs, scratch):
    folder, patient, diagnosis, changes = inputs
    parts = _split_feed(spark, changes, f"{scratch}/parts")
    stream_dir = f"{scratch}/incoming"
    table, ckpt, profile = f"{scratch}/table", f"{scratch}/ckpt", f"{scratch}/profile"
    S.rebuild_profile(patient, diagnosis, profile, [folder])
    _stage(spark, parts, stream_dir, 2)
    src = feed.read_change_stream(spark, f"{stream_dir}/*", max_files_per_trigger=1)
    feed.stream_profile_updates(src, patient, diagnosis, table, profile, ckpt).awaitTermination()
    _stage(spark, parts, stream_dir, 3)  # the rest of the feed arrives after a stop
    src = feed.read_change_stream(spark, f"{stream_dir}/*", max_files_per_trigger=1)
    feed.stream_profile_updates(src, patient, diagnosis, table, profile, ckpt).awaitTermination()
    merged = C.apply_diagnosis_changes(diagnosis, changes)
    assert _bag(feed.read_maintained_diagnosis(spark, table)) == _bag(merged)
    assert _bag(S.read_table_at(spark, profile, P.STAY)) == _bag(P.comorbidity_profile(patient, merged))


def test_stream_hourly_counts_match_batch(spark, inputs, scratch):
    _, _, _, changes = inputs
    parts = _split_feed(spark, changes, f"{scratch}/parts")
    stream_dir = f"{scratch}/incoming"
    _stage(spark, parts, stream_dir, 3)
    src = feed.read_change_stream(spark, f"{stream_dir}/*", max_files_per_trigger=1)
    feed.stream_hourly_change_counts(src, f"{scratch}/counts", f"{scratch}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{scratch}/counts")
    valid = C.valid_changes(changes)
    expected = (valid.groupBy(F.window("changed_at", "1 hour").start.alias("window_start"), "op")
                .agg(F.count(F.lit(1)).alias("changes")))
    assert _bag(got.select("window_start", "op", "changes")) == _bag(expected)


# The change rows below are made up for the test.
def test_late_changes_boundary(spark):
    rows = [(1, "insert", 10, 1, None, 0, None, "428.0", None, "2014-01-01 00:00:00", "2014-01-01 01:00:00"),
            (2, " Update ", 10, 1, None, 0, None, "428.0", None, "2014-01-01 00:00:00", "2014-01-01 01:00:01"),
            (3, "merge", 11, 1, None, 0, None, "428.0", None, "2014-01-01 00:00:00", "2014-01-02 00:00:00"),
            (2, " Update ", 10, 1, None, 0, None, "428.0", None, "2014-01-01 00:00:00", "2014-01-01 01:00:01")]
    ddl = ("change_seq bigint, op string, diagnosisid bigint, patientunitstayid bigint, "
           "activeupondischarge string, diagnosisoffset int, diagnosisstring string, icd9code string, "
           "diagnosispriority string, changed_at string, arrived_at string")
    df = spark.createDataFrame(rows, ddl).withColumn("changed_at", F.to_timestamp("changed_at")) \
        .withColumn("arrived_at", F.to_timestamp("arrived_at"))
    valid = C.valid_changes(df)
    assert sorted(r.change_seq for r in valid.collect()) == [1, 2]
    assert [(r.change_seq, r.lag_seconds) for r in C.late_changes(valid).collect()] == [(2, 3601)]
    assert [r.reason for r in C.quarantined_changes(df).collect()] == ["unknown op"]
