"""Codes for diagnoses that were charted without one.

A charted diagnosis is a path from general to specific, as in ``renal|disorder of kidney|acute
renal failure``.  Every leading part of the path of a coded diagnosis votes for its code.  A diagnosis
without a code takes the winner under the longest leading part of its own path that has votes, so
it is coded like the same diagnosis elsewhere or else like the nearest broader one.

Votes are counted once per different path and code before paths are taken apart, so a diagnosis
charted very often is one row by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comorbid.functions.codes import full_code, is_usable_code
from comorbid.sources.tables import conform


def diagnosis_path(text: Column) -> Column:
    """The parts between bars, lower-cased and without spaces around them; null for blank text."""
    parts = F.transform(F.split(F.lower(text), r"\|"), lambda part: F.btrim(part, F.lit(" ")))
    return F.when(F.btrim(text, F.lit(" ")) != "", parts)


def _with_runs(paths: DataFrame) -> DataFrame:
    """A row for each leading part of ``path``, as ``run``."""
    parts = F.explode(F.sequence(F.lit(1), F.size("path"))).alias("parts")
    return paths.select("*", parts).withColumn("run", F.slice("path", F.lit(1), F.col("parts")))


def suggest_missing_codes(diagnosis: DataFrame) -> DataFrame:
    """One row per diagnosis without a full code: the code suggested and what speaks for it.

    ``matched_parts`` is the length of the leading part that decided, ``support`` the number of
    coded diagnoses under it with this code and ``candidates`` of all coded ones.  Ties go to the
    smallest code.  Without a path or a match, ``code`` is null and the numbers are 0.
    """
    rows = conform(diagnosis, "diagnosis", ["diagnosisid", "diagnosisstring", "icd9code"]).dropDuplicates(["diagnosisid"])
    code = F.when(is_usable_code(F.col("icd9code")), F.nullif(full_code(F.col("icd9code")), F.lit("")))
    rows = rows.select("diagnosisid", diagnosis_path(F.col("diagnosisstring")).alias("path"), code.alias("code"))
    coded = rows.where("code is not null and path is not null").groupBy("path", "code").agg(F.count("*").alias("support"))
    votes = _with_runs(coded).groupBy("run", "code").agg(F.sum("support").alias("support"))
    winners = votes.groupBy("run").agg(
        F.min_by(F.struct("code", "support"), F.struct(-F.col("support"), "code")).alias("best"), F.sum("support").alias("candidates"))
    uncoded = rows.where("code is null").select("diagnosisid", "path")
    found = (_with_runs(uncoded.where("path is not null").select("path").distinct()).join(winners, "run")
             .groupBy("path").agg(F.max_by(F.struct("best.*", "parts", "candidates"), "parts").alias("found")))
    return uncoded.join(found, "path", "left").select(
        "diagnosisid", "found.code", F.coalesce("found.parts", F.lit(0)).alias("matched_parts"),
        *(F.coalesce(f"found.{c}", F.lit(0)).cast("long").alias(c) for c in ("support", "candidates")))


# ---- SQL statement of the same result (DuckDB dialect, tables as views) -------------------
# Placeholders are filled by ``comorbid.functions.sqltext.render``, with full codes.

SUGGEST_MISSING_CODES_SQL = """
WITH once AS (SELECT DISTINCT diagnosisid, diagnosisstring, icd9code FROM diagnosis),
paths AS (
  SELECT diagnosisid, CASE WHEN icd9code <> '' AND {code} <> '' THEN {code} END AS code,
         CASE WHEN trim(diagnosisstring, ' ') <> ''
              THEN list_transform(string_split(lower(diagnosisstring), '|'), lambda part: trim(part, ' ')) END AS path
  FROM once),
votes AS (
  SELECT path[1:n] AS run, code, count(*) AS support
  FROM (SELECT path, code, unnest(range(1, len(path) + 1)) AS n FROM paths WHERE code IS NOT NULL AND path IS NOT NULL)
  GROUP BY ALL),
winners AS (
  SELECT *, sum(support) OVER (PARTITION BY run) AS candidates,
         row_number() OVER (PARTITION BY run ORDER BY support DESC, code) AS place
  FROM votes),
found AS (
  SELECT u.path, w.code, len(w.run) AS parts, support, candidates
  FROM (SELECT DISTINCT path, unnest(range(1, len(path) + 1)) AS n FROM paths WHERE code IS NULL) u
  JOIN winners w ON w.run = u.path[1:u.n] AND w.place = 1
  QUALIFY row_number() OVER (PARTITION BY u.path ORDER BY u.n DESC) = 1)
SELECT p.diagnosisid, f.code, coalesce(f.parts, 0), coalesce(f.support, 0), coalesce(CAST(f.candidates AS BIGINT), 0)
FROM paths p LEFT JOIN found f ON p.path = f.path
WHERE p.code IS NULL"""
