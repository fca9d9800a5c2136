"""Token counts of documents in flat token files that have no index.

Such a file is one long array of ids in which an end-of-document id follows each document.
Files are cut into blocks of equal size wherever they fall; tasks search the blocks side by
side.  A document may begin many blocks before its end, so a prefix scan over the blocks'
summaries then carries two values across: documents ended so far and the last end seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from comorbid.llm.common import schema_with, spread, stored
from comorbid.llm.token_files import open_file

#: Ids in a block.
BLOCK_IDS = 1 << 21


def find_separators(blocks: DataFrame, separator: int, width: int) -> DataFrame:
    """``blocks`` (``path``, ``block``, ``first``, ``size``: ids) with ``ends``, the separators' places in the file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    ids = np.frombuffer(file.read_at(row["size"] * width, row["first"] * width), f"<u{width}")
                row["ends"] = np.flatnonzero(ids == separator) + row["first"]
                yield pa.RecordBatch.from_pylist([row], pa.schema([*batch.schema, ("ends", pa.list_(pa.int64()))]))

    return blocks.mapInArrow(run, schema_with(blocks, "ends", T.ArrayType(T.LongType())))


def count_tokens(spark: SparkSession, files: str, separator: int, width: int = 2, block_ids: int = BLOCK_IDS,
                 finished: DataFrame | None = None) -> DataFrame:
    """``(path, document, start, n_tokens, ended)`` for each document of the token files.

    ``files`` is a folder or pattern; ids are little-endian unsigned integers of ``width`` bytes.
    ``document`` counts from 0 in each file, ``start`` is the place of its first id, and
    ``n_tokens`` leaves the separator out, so two separators in a row enclose a document of 0.
    ``finished`` has the ``path`` of each file to read; without it, all are read.  Give it where tasks
    wrote the files, as lost ones leave parts of files behind.

    Ids after the last separator form a document that has not ``ended``.  Empty files give no rows; a
    file whose length is no multiple of ``width`` raises an error.
    """
    found = spark.read.format("binaryFile").load(files).select("path", "length")  # contents are not read
    if finished is not None:
        name = F.element_at(F.split("path", "/"), -1).alias("name")  # stores differ in how they write the folder
        found = found.select("*", name).join(finished.select(name).distinct(), "name", "left_semi").drop("name")
        found = stored(found, "separators")  # or else Spark would check the lengths first
    whole = F.when(F.col("length") % width == 0, F.col("length") / width)
    ids = F.coalesce(whole, F.raise_error(F.concat(F.lit("not a whole number of ids: "), "path")).cast("double")).cast("long")
    cut = found.select("path", ids.alias("n")).where("n > 0").select(
        "path", "n", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / block_ids))).alias("block"))
    first = F.col("block") * block_ids
    blocks = cut.select("path", F.col("block").cast("long"), first.cast("long").alias("first"),
                        F.least(F.lit(block_ids), F.col("n") - first).cast("long").alias("size"))
    seen = stored(find_separators(spread(blocks, "path", "block"), separator, width), "separators")

    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = seen.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    carried = summary.select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
                             F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"))
    stitched = seen.join(carried, ["path", "block"])
    begins = F.concat(F.array(F.col("previous") + 1), F.transform("ends", lambda e: e + 1))
    ended = stitched.select("path", "documents", F.posexplode(F.arrays_zip(
        F.slice(begins, F.lit(1), F.size("ends")).alias("start"), F.col("ends").alias("end"))).alias("i", "d"))
    ended = ended.select("path", (F.col("documents") + F.col("i")).alias("document"), F.col("d.start").alias("start"),
                         (F.col("d.end") - F.col("d.start")).alias("n_tokens"), F.lit(True).alias("ended"))
    files_end = seen.groupBy("path").agg(F.sum(F.size("ends")).alias("document"), F.max(F.array_max("ends")).alias("last"),
                                         F.max(F.col("first") + F.col("size")).alias("n"))
    start = F.coalesce(F.col("last") + 1, F.lit(0))
    tail = files_end.where(start < F.col("n")).select("path", "document", start.alias("start"),
                                                      (F.col("n") - start).alias("n_tokens"), F.lit(False).alias("ended"))
    return ended.union(tail)
