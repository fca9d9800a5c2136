"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comorbid.session import run_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Few small rows that each stand for much work, dealt over all shuffle partitions.

    With its number stated, Spark does not merge the partitions for being small.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.array_remove(parts, "")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def schema_with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    """The columns of ``df`` and one more."""
    return T.StructType([*df.schema.fields, T.StructField(name, kind)])


def packed(documents: DataFrame) -> DataFrame:
    """``text`` and ``carried``, all other columns in one, so that none can clash with a new one."""
    rest = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    return documents.select(F.struct(*rest).alias("carried") if rest else F.lit(0).alias("carried"), "text")


def unpacked(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` from ``packed`` rows; ``n_chars``, if there, is counted anew from ``text``."""
    def column(name: str) -> Column:
        if name == "text":
            return F.col("text")
        if name == "n_chars":
            return F.length("text").cast(documents.schema[name].dataType).alias(name)
        return F.col("carried")[name].alias(name)
    return rows.select(*map(column, documents.columns))
