"""Size-checked broadcasting.

A side is broadcast only after its size has been measured: one small job counts its rows and
the bytes of its string columns, and the estimate is compared with the session's
``spark.sql.autoBroadcastJoinThreshold``.  Below that bound the rows become a local table;
beyond it the caller's join stays a shuffle join, where AQE can still split skewed partitions.
Nothing stays cached.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fixed per-row overhead of an UnsafeRow field, used for the estimate.
_FIELD_BYTES = 8


def _threshold(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
             "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)


def estimated_bytes(df: DataFrame) -> int:
    """Rows times fixed field width plus the UTF-8 bytes of all string columns."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).alias(f"b{i}")
             for i, c in enumerate(strings)]
    row = df.agg(*aggs).first()
    rows = row["rows"]
    return rows * _FIELD_BYTES * len(df.columns) + sum(row[f"b{i}"] for i in range(len(strings)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` as a local table marked for broadcast when under the threshold, else unchanged."""
    limit = _threshold(df)
    if limit <= 0:
        return df
    held = df.select("*").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if estimated_bytes(held) > limit:
            return df
        return F.broadcast(df.sparkSession.createDataFrame(held.toArrow(), held.schema))
    finally:
        held.unpersist()
