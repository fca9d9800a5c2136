"""Declared schemas of the clinical tables and readers that enforce them.

Each reader loads a Parquet table (or any path Spark can read as Parquet), checks that the
columns the caller needs exist with a compatible type, and selects and casts exactly those
columns.  Selecting early lets Catalyst prune the Parquet scan to the needed columns; the
check itself only reads the file footer.

A column is compatible when its stored type equals the declared type, or is a narrower
integer type of a declared integer type.  Code and text columns must be strings: a numeric
``icd9code`` would compare as a number and silently break the string ranges of the rules.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOSPITAL_SCHEMA = T.StructType([
    T.StructField("hospitalid", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("numbedscategory", T.StringType()),
    T.StructField("teachingstatus", T.BooleanType()),
])

PATIENT_SCHEMA = T.StructType([
    T.StructField("patientunitstayid", T.LongType()),
    T.StructField("patienthealthsystemstayid", T.LongType()),
    T.StructField("uniquepid", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("hospitalid", T.LongType()),
    T.StructField("unittype", T.StringType()),
    T.StructField("unitvisitnumber", T.IntegerType()),
    T.StructField("hospitaladmitoffset", T.IntegerType()),
    T.StructField("unitdischargeoffset", T.IntegerType()),
    T.StructField("hospitaldischargeoffset", T.IntegerType()),
    T.StructField("hospitaldischargeyear", T.IntegerType()),
    T.StructField("unitdischargestatus", T.StringType()),
    T.StructField("hospitaldischargestatus", T.StringType()),
])

DIAGNOSIS_SCHEMA = T.StructType([
    T.StructField("diagnosisid", T.LongType()),
    T.StructField("patientunitstayid", T.LongType()),
    T.StructField("activeupondischarge", T.StringType()),
    T.StructField("diagnosisoffset", T.IntegerType()),
    T.StructField("diagnosisstring", T.StringType()),
    T.StructField("icd9code", T.StringType()),
    T.StructField("diagnosispriority", T.StringType()),
])

CHANGES_SCHEMA = T.StructType(
    [T.StructField("change_seq", T.LongType()), T.StructField("op", T.StringType())]
    + list(DIAGNOSIS_SCHEMA.fields)
    + [T.StructField("changed_at", T.TimestampType()),
       T.StructField("arrived_at", T.TimestampType())]
)

SCHEMAS = {
    "hospital": HOSPITAL_SCHEMA,
    "patient": PATIENT_SCHEMA,
    "diagnosis": DIAGNOSIS_SCHEMA,
    "diagnosis_changes": CHANGES_SCHEMA,
}

# The columns the comorbidity build itself needs.
PATIENT_ID_COLUMNS = ("patientunitstayid", "patienthealthsystemstayid", "uniquepid")
DIAGNOSIS_CODE_COLUMNS = ("patientunitstayid", "icd9code")

_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


class SchemaError(ValueError):
    """A table lacks a required column or stores it with an incompatible type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    s, d = _INTEGRAL_WIDTH.get(type(stored)), _INTEGRAL_WIDTH.get(type(declared))
    if s is not None and d is not None:
        return s <= d
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return False


def conform(df: DataFrame, table: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Check and select the given columns of ``df`` against the declared schema of ``table``.

    Raises ``SchemaError`` on a missing column or an incompatible type, before any job runs.
    """
    schema = SCHEMAS[table]
    wanted = list(columns) if columns is not None else schema.fieldNames()
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name in wanted:
        declared = schema[name].dataType
        if name not in stored:
            problems.append(f"missing column {name!r}")
        elif not _compatible(stored[name], declared):
            problems.append(
                f"column {name!r} is {stored[name].simpleString()}, "
                f"expected {declared.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{table}: " + "; ".join(problems))
    return df.select([F.col(n).cast(schema[n].dataType).alias(n) for n in wanted])


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read a Parquet table and conform it to the declared schema of ``table``."""
    return conform(spark.read.parquet(path), table, columns)


def load(spark: SparkSession, tables_dir: str, table: str,
         columns: Iterable[str] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<table>.parquet`` with its declared schema."""
    return read_table(spark, table_path(tables_dir, table), table, columns)


def scan_patient(spark: SparkSession, path: str) -> DataFrame:
    """The three identifier columns of the patient table, values exactly as stored."""
    return read_table(spark, path, "patient", PATIENT_ID_COLUMNS)


def scan_diagnosis(spark: SparkSession, path: str) -> DataFrame:
    """Unit stay and raw code text of every diagnosis row, repeated rows kept."""
    return read_table(spark, path, "diagnosis", DIAGNOSIS_CODE_COLUMNS)
