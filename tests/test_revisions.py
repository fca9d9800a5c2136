"""Streams on chart revisions give the same result in one batch, in several, and after a restart."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from comorbid import jobs
from comorbid.operators.history import indicator_periods, stay_version_masks
from comorbid.operators.profile import STAY
from comorbid.sources.tables import CHANGES_SCHEMA, DIAGNOSIS_SCHEMA
from comorbid.streaming import revisions
from comorbid.streaming.feed import read_change_stream


@pytest.fixture(scope="module")
def late_feed(spark, sf01, tmp_path_factory):
    """A folder to which a feed is delivered in parts, those with the latest changes first."""
    folder = str(tmp_path_factory.mktemp("feed"))
    feed = spark.read.parquet(f"{sf01}/diagnosis_changes.parquet").where("diagnosisid % 8 = 0")
    parts = [feed.where("changed_at >= '2015-06-01'"), feed.where("changed_at < '2014-08-01'"), feed.where("changed_at >= '2014-08-01' and changed_at < '2015-07-01'")]
    return folder, feed, parts


def _deliver(parts, folder, run):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)
        run(read_change_stream(part.sparkSession, folder, 1)).awaitTermination()


def test_sessions_survive_restarts(spark, sf01, late_feed, scratch):
    _, feed, parts = late_feed
    diagnosis = jobs._diagnosis(spark, sf01)
    _deliver(parts, f"{scratch}/in", lambda s: revisions.stream_edit_sessions(s, diagnosis, f"{scratch}/out", f"{scratch}/checkpoint"))
    expected = revisions.edit_sessions(feed, diagnosis)
    assert sorted(spark.read.parquet(f"{scratch}/out").collect()) == sorted(expected.collect())


def test_sessions_end_after_half_an_hour(spark):
    """Made-up edits: 29 minutes go on, 30 do not."""
    start = datetime(2014, 5, 1)
    feed = [(n, "update", n % 2, 7, None, 0, "", "486", None, start + timedelta(minutes=m), start) for n, m in enumerate([0, 29, 59, 60])]
    rows = revisions.edit_sessions(spark.createDataFrame(feed, CHANGES_SCHEMA), spark.createDataFrame([], DIAGNOSIS_SCHEMA)).collect()
    assert sorted((r.changes, r.diagnoses, r.session_end) for r in rows) == [(2, 2, start + timedelta(minutes=29)), (2, 2, start + timedelta(minutes=60))]


def test_alerts_survive_restarts_and_late_changes(spark, sf01, late_feed, scratch):
    _, feed, parts = late_feed
    patient, diagnosis = jobs._patient(spark, sf01), jobs._diagnosis_all(spark, sf01)
    _deliver(parts, f"{scratch}/in", lambda s: revisions.stream_withdrawn_comorbidities(s, patient, diagnosis, f"{scratch}/out", f"{scratch}/checkpoint"))
    found = [tuple(r) for r in revisions.read_withdrawn_comorbidities(spark, f"{scratch}/out").collect()]

    periods = {}
    for r in indicator_periods(stay_version_masks(patient, diagnosis, feed), hierarchies=False).orderBy("period").collect():
        periods.setdefault((r[STAY], r.indicator), []).append((r.valid_from, r.valid_to))
    latest = feed.where("diagnosisid is not null and lower(trim(op)) in ('insert', 'update', 'delete')").agg(F.max("changed_at")).first()[0]
    expected = [(*key, end) for key, spans in periods.items() for (_, end), (back, _) in zip(spans, [*spans[1:], (latest, None)])
                if end and back - end >= timedelta(hours=24)]
    assert sorted(found) == sorted(expected) and len(expected) > 20
