"""Uniform shuffle of a table into shards of exact sizes.

A global sort by a random number would settle the shard sizes only by reading back where every
row fell.  Here they are fixed first: rows are divided into groups, and a communication matrix,
drawn from the multivariate hypergeometric law, says how many rows each group sends to each
shard.  That is the law of the counts under a uniform permutation of the whole table.  Each
group permutes its rows and deals them out by its row of the matrix; each shard permutes what
it received (Sanders, "Random permutations on distributed, external and hierarchical memory",
1998).
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comorbid.llm.common import free_name, stored

#: Rows that one task permutes, about.
GROUP_ROWS = 1 << 16


def communication_matrix(groups: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each group sends to each shard; shard sizes differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(groups)
    free = np.array([total // shards + (s < total % shards) for s in range(shards)])
    matrix = []
    for n in groups:
        sent = rng.multivariate_hypergeometric(free, n, method="marginals")
        free = free - sent
        matrix.append(sent.tolist())
    return matrix


def shuffle_into_shards(table: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``table`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in a shard).

    Every assignment of rows to places is equally likely, and shard sizes differ by at most one
    row.  All rows are placed, repeated ones and nulls included; an empty table stays empty and
    some shards stay empty if there are fewer rows than shards.  If the table already has a
    column named ``shard`` or ``slot``, the new one gets a trailing underscore.

    The matrix has a row for each ``GROUP_ROWS`` rows and is drawn by the driver.
    """
    spark = table.sparkSession
    at, shard, slot = (free_name(table, c) for c in ("place", "shard", "slot"))
    rows = stored(table.withColumn(at, F.monotonically_increasing_id()), "shards")
    total = rows.count()
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_groups = max(least, math.ceil(total / GROUP_ROWS))
    parts = max(math.ceil(least / shards), math.ceil(total / shards / GROUP_ROWS))

    def draw(label: str):
        return F.xxhash64(F.lit(seed), F.lit(label), F.col("at"))

    ids = rows.select(F.col(at).alias("at")).withColumn("group", F.pmod(draw("group"), F.lit(n_groups)))
    counts = {r[0]: r[1] for r in ids.groupBy("group").count().collect()}  # one row for each group
    groups = sorted(counts)
    matrix = communication_matrix([counts[g] for g in groups], shards, seed)
    ends = json.dumps([{"group": g, "ends": np.cumsum(m).tolist()} for g, m in zip(groups, matrix)])
    ends = spark.range(1).select(F.inline(F.from_json(F.lit(ends), "array<struct<group:bigint,ends:array<bigint>>>")))

    local = Window.partitionBy("group").orderBy(draw("send"), "at")
    sent = ids.withColumn("rank", F.row_number().over(local)).join(ends, "group")
    sent = sent.select("at", F.size(F.filter("ends", lambda e: e < F.col("rank"))).alias("shard"),
                       F.pmod(draw("part"), F.lit(parts)).alias("part"))
    sent = stored(sent, "shards")

    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sent.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    again = Window.partitionBy("shard", "part").orderBy(draw("receive"), "at")
    placed = (sent.withColumn("rank", F.row_number().over(again)).join(offsets, ["shard", "part"])
              .select(F.col("at").alias(at), F.col("shard").alias(shard),
                      (F.col("offset") + F.col("rank") - 1).alias(slot)))
    return rows.join(placed, at).select(*table.columns, shard, slot)
