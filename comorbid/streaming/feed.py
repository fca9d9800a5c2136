"""Structured Streaming jobs over the diagnosis change feed.

The feed is read with its declared schema from a folder of Parquet files (new files are
new arrivals).  Every job keeps its progress and operator state in a checkpoint folder, so
a stopped job restarts where it left off, and every sink is idempotent per micro-batch, so
a batch replayed after a failure leaves the same result.

* ``stream_diagnosis_changes``: each batch's latest change per diagnosis is added to the maintained
  table.  Readers take the latest one of each diagnosis (by ``changed_at``, ties to the larger
  ``change_seq``).  The table itself is the state, so late rows are never dropped, repeated
  deliveries change nothing and no operator state grows.
* ``stream_profile_updates``: the same merge, then the stored profile rows of the hospital
  stays touched by the batch are computed anew.
* ``stream_hourly_change_counts``: per event-time hour and operation, distinct changes, however
  late they arrive.  Exact counts need every ``change_seq`` seen so far; it is kept in the
  query's state, one number per change.
* ``stream_watermarked_counts``: the same counts with a two-hour event-time watermark;
  windows are emitted once closed and later changes are dropped.
* ``stream_first_onset``: per hospital stay and indicator, the earliest event time of an
  insert or update whose code feeds the indicator.

Maintained tables hold a version for each batch (see ``comorbid.plans.store``).  A batch reads
only earlier versions, so a batch repeated after a stop finds what it found the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comorbid.functions.classify import fed_indicator_names, flag_mask
from comorbid.functions.codes import char5_code, is_usable_code
from comorbid.operators.changes import (
    DIAGNOSIS_COLUMNS,
    is_valid_change,
    latest_rows,
    normalized_op,
    usable_changes,
    valid_changes,
    winning_changes,
)
from comorbid.operators.profile import STAY, UNIT
from comorbid.plans.store import (
    VERSION,
    refresh_profile_for_units,
    write_table,
    write_version,
)
from comorbid.sources.tables import CHANGES_SCHEMA, conform

DELETED = "_deleted"
ID = "diagnosisid"
#: When the change behind a maintained row happened; NULL for rows that no change has touched.
_ORDER = ("changed_at", "change_seq")


def read_change_stream(spark: SparkSession, files: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of Parquet files: those in a folder, or matching a pattern."""
    reader = spark.readStream.schema(CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(files)


def valid_change_stream(changes: DataFrame) -> DataFrame:
    """Valid changes (known op, non-NULL diagnosisid) with the op trimmed and lower-cased."""
    return changes.where(is_valid_change()).withColumn("op", normalized_op())


def completed(spark: SparkSession, path: str) -> bool:
    """True if a write to ``path`` has been completed."""
    file = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)


def _versions_before(spark: SparkSession, table: str, before: int | None) -> DataFrame:
    rows = spark.read.parquet(table).withColumn("changed", F.col(VERSION) > 0)
    return rows if before is None else rows.where(F.col(VERSION) < before)


def read_maintained_diagnosis(spark: SparkSession, table: str, before: int | None = None,
                              columns=DIAGNOSIS_COLUMNS) -> DataFrame:
    """The maintained diagnosis table: each diagnosis once, as its latest change left it."""
    return latest_rows(_versions_before(spark, table, before).withColumnRenamed(DELETED, "deleted"), columns)


def init_maintained_diagnosis(diagnosis: DataFrame, table: str) -> None:
    """Write the starting diagnosis table once; readers keep one of repeated copies.

    Skipped when the table was already committed, so a restarted job keeps its progress.
    """
    if not completed(diagnosis.sparkSession, table):
        write_table(conform(diagnosis, "diagnosis").select(*DIAGNOSIS_COLUMNS, F.lit(False).alias(DELETED),
                                F.lit(None).cast("timestamp").alias(_ORDER[0]),
                                F.lit(None).cast("bigint").alias(_ORDER[1])), table, mode="overwrite")


def merge_changes(batch: DataFrame, table: str, version: int) -> DataFrame:
    """Store the latest change of each diagnosis in a batch; return the unit stays they touch.

    Touched unit stays are those on the replaced rows (old image) and on the changes (new
    image).  Changes older than what the table has touch none.  Only versions that the batch does
    not write are looked up, and only if the caller uses the result.
    """
    latest = winning_changes(usable_changes(batch))
    write_version(latest.select(*DIAGNOSIS_COLUMNS, (F.col("op") == "delete").alias(DELETED), *_ORDER), table, version)
    order = F.struct("changed", *_ORDER)
    held = _versions_before(batch.sparkSession, table, version).select(ID, order.alias("_held"), F.when(~F.col(DELETED), F.col(UNIT)).alias("_old_unit"))
    held = held.repartition(ID).groupBy(ID).agg(F.max("_held").alias("_held"), F.max_by("_old_unit", "_held").alias("_old_unit"))
    newer = latest.select(ID, UNIT, F.struct(F.lit(True).alias("changed"), *_ORDER).alias("_new")).join(held, ID, "left").where(
        F.col("_held").isNull() | (F.col("_new") > F.col("_held")))
    return (newer.select(F.explode(F.array(UNIT, "_old_unit")).alias(UNIT))
            .where(F.col(UNIT).isNotNull()).distinct())


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_diagnosis_changes(changes: DataFrame, diagnosis: DataFrame, table: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the diagnosis table with every streamed change applied."""
    init_maintained_diagnosis(diagnosis, table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_changes(batch, table, batch_id + 1)

    return _start(changes, sink, checkpoint, "append", available_now, None)


def stream_profile_updates(changes: DataFrame, patient: DataFrame, diagnosis: DataFrame,
                           table: str, profile: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Merge streamed changes into ``table`` and refresh the touched rows of ``profile``.

    ``profile`` must hold a stored profile built over ``patient`` and ``diagnosis`` (see
    ``comorbid.plans.store.rebuild_profile``).
    """
    init_maintained_diagnosis(diagnosis, table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        units = merge_changes(batch, table, version)
        current = read_maintained_diagnosis(batch.sparkSession, table, version + 1, (UNIT, "icd9code"))
        refresh_profile_for_units(patient, current, units, profile, version)

    return _start(changes, sink, checkpoint, "append", available_now, None)


def hourly_counts(changes: DataFrame, watermark: str | None) -> DataFrame:
    valid = valid_change_stream(changes)
    if watermark:
        deduped = valid.withWatermark("changed_at", watermark).dropDuplicatesWithinWatermark(["change_seq"])
    else:
        deduped = valid.dropDuplicates(["change_seq"])
    return (deduped.groupBy(F.window("changed_at", "1 hour"), "op")
            .agg(F.count(F.lit(1)).alias("changes"))
            .select(F.col("window.start").alias("window_start"), "op", "changes"))


def stream_hourly_change_counts(changes: DataFrame, target: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Hourly event-time counts; ``target`` holds the full result.

    Windows are never closed and repeated deliveries are recognised however far apart they are,
    so a change counts once, whenever it arrives.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return _start(hourly_counts(changes, None), sink, checkpoint, "complete", available_now, None)


def stream_watermarked_counts(changes: DataFrame, target: str, checkpoint: str,
                              watermark: str = "2 hours",
                              available_now: bool = True) -> StreamingQuery:
    """Hourly counts emitted once the event-time watermark passes; later rows are dropped.

    Each batch's closed windows are a version of ``target``, replaced if the batch is
    repeated, so the result never double counts.
    """
    counts = hourly_counts(changes, watermark)
    _start_empty(counts, target)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, target, batch_id + 1)

    return _start(counts, sink, checkpoint, "append", available_now, None)


def _start_empty(like: DataFrame, target: str) -> None:
    """Give ``target`` its columns, so that it can be read before a batch has rows."""
    path = f"{target}/{VERSION}=0"
    if not completed(like.sparkSession, path):
        like.sparkSession.createDataFrame([], like.schema).write.mode("overwrite").parquet(path)


def first_onsets(changes: DataFrame, patient: DataFrame) -> DataFrame:
    """Earliest feeding change per hospital stay and indicator; codes are classified once each."""
    fed = valid_changes(changes).where(F.col("op").isin("insert", "update") & is_usable_code(F.col("icd9code")))
    codes = (fed.select("icd9code").distinct()
             .select("icd9code", flag_mask(char5_code(F.col("icd9code"))).alias("m")).where(F.col("m") != 0))
    stays = patient.select(UNIT, STAY).where(F.col(STAY).isNotNull())
    return (fed.select(UNIT, "changed_at", "icd9code").join(codes, "icd9code").join(stays, UNIT)
            .select(STAY, "changed_at", F.explode(fed_indicator_names(F.col("m"))).alias("indicator"))
            .groupBy(STAY, "indicator").agg(F.min("changed_at").alias("first_seen")))


def read_first_onsets(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).groupBy(STAY, "indicator").agg(F.min("first_seen").alias("first_seen"))


def stream_first_onset(changes: DataFrame, patient: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Add each batch's first feeding event times to ``target``; ``read_first_onsets`` reads it."""
    spark = patient.sparkSession
    _start_empty(first_onsets(spark.createDataFrame([], CHANGES_SCHEMA), patient), target)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(first_onsets(batch, patient), target, batch_id + 1)

    return _start(changes, sink, checkpoint, "append", available_now, None)
