"""URL filter: rules for hosts and paths, then a tree of path templates learned for each host.

Rules decide first.  What they leave open is judged by templates: within a host, path segments that
few URLs share (numbers, names) become wildcards, so that ``/shop/item/123`` and
``/shop/item/456`` both read ``/shop/item/*``.  URLs with a known verdict, by rule or by label, fill
the tree's branches with evidence.  Neighbouring branches whose shares of bad URLs do not differ
significantly are merged, so that thin evidence adds up.  A URL then gets the verdict of its
deepest branch with enough evidence; a branch is rejected when its smoothed share of good URLs is
low.  URLs without evidence are allowed.

Everything is grouped by counts first, so a host with very many URLs is a few rows by the time its
branches are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comorbid.llm.common import free_name, stored

BLOCK, ALLOW = "block", "allow"
#: Templates describe this many levels of a path; deeper ones do not split a branch further.
LEVELS = 6
#: A segment keeps its name if it is this share of its host's segments at its level, and so many URLs have it.
MIN_SHARE, MIN_URLS = 0.02, 3
#: URLs of known verdict that a branch needs, and how many at the overall share are added to smooth it.
MIN_KNOWN, PRIOR_WEIGHT = 3, 2
#: Branches below this share of good URLs are rejected.
MIN_PURITY = 0.3
#: Standard errors by which the shares of different branches differ.
SIGNIFICANT = 2.0
WILDCARD = "*"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; '' without one or for null."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end; '' like the host."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule is a host and the start of a path, as in ``example.org/en/``; it fits the host and its
    subdomains.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _templates(paths: DataFrame) -> DataFrame:
    """``paths`` with ``template``: its ``segments``, those that few URLs share replaced by wildcards."""
    counts = (paths.select("host", "urls", F.posexplode("segments").alias("level", "segment"))
              .groupBy("host", "level", "segment").agg(F.sum("urls").alias("urls")))
    counts = stored(counts, "url-segments")
    totals = counts.groupBy("host", "level").agg(F.sum("urls").alias("total"))
    named = (counts.where(F.col("urls") >= MIN_URLS).join(totals, ["host", "level"])
             .where(F.col("urls") >= MIN_SHARE * F.col("total"))
             .groupBy("host").agg(F.collect_list(F.struct("level", "segment")).alias("named")))
    names = F.coalesce("named", F.array().cast("array<struct<level:int,segment:string>>"))
    template = F.transform("segments", lambda s, i: F.when(
        F.array_contains(names, F.struct(i.alias("level"), s.alias("segment"))), s).otherwise(WILDCARD))
    return paths.join(named, "host", "left").select(*paths.columns, template.alias("template"))


def _branches(templates: DataFrame) -> DataFrame:
    """Known and bad URLs in each branch of the trees, neighbours with like shares merged."""
    def sums(rows):
        return rows.agg(F.sum("known").alias("known"), F.sum("bad").alias("bad"))

    leaves = sums(templates.where("known > 0 and size(template) > 0").groupBy("host", "template"))
    nodes = sums(leaves.withColumn("level", F.explode(F.sequence(F.lit(1), F.size("template"))))
                 .groupBy("host", F.slice("template", F.lit(1), F.col("level")).alias("branch")))
    # At most 1 / MIN_SHARE names and one wildcard stand below a branch.
    parent = F.slice("branch", F.lit(1), F.size("branch") - 1)
    beside = Window.partitionBy("host", parent).orderBy(F.col("bad") / F.col("known"), "branch")
    known, bad = F.lag("known").over(beside), F.lag("bad").over(beside)
    share = (F.col("bad") + bad + 1) / (F.col("known") + known + 2)
    error = F.sqrt(share * (1 - share) * (1 / F.col("known") + 1 / known))
    apart = F.col("bad") / F.col("known") - bad / known > SIGNIFICANT * error
    nodes = nodes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    nodes = nodes.withColumn("merged", F.sum("apart").over(beside.rowsBetween(Window.unboundedPreceding, 0)))
    together = Window.partitionBy("host", parent, "merged")
    return nodes.select("host", "branch", *(F.sum(c).over(together).alias(c) for c in ("known", "bad")))


def rejected_paths(known: DataFrame) -> DataFrame:
    """``(host, path)`` of the open URLs that the verdicts on similar ones speak against.

    ``known`` has ``host``, ``path`` and ``bad``, null for open URLs.
    """
    paths = known.groupBy("host", "path").agg(F.count("*").alias("urls"), F.count("bad").alias("known"), F.count_if("bad").alias("bad"))
    segments = F.slice(F.array_remove(F.split("path", "/"), ""), 1, LEVELS)
    templates = stored(_templates(stored(paths.withColumn("segments", segments), "url-paths")), "url-templates")
    branches = stored(_branches(templates), "url-branches")
    total = templates.agg(F.sum("known"), F.sum("bad")).first()
    good = 1 - total[1] / total[0] if total[0] else 1.0
    purity = (F.col("known") - F.col("bad") + PRIOR_WEIGHT * good) / (F.col("known") + PRIOR_WEIGHT)
    judged = branches.where(F.col("known") >= MIN_KNOWN).select("host", "branch", purity.alias("purity"))
    open_ = templates.where("known < urls and size(template) > 0")
    above = F.transform(F.sequence(F.lit(1), F.size("template")), lambda n: F.slice("template", F.lit(1), n))
    deepest = (open_.select("host", "template").distinct().withColumn("branch", F.explode(above)).join(judged, ["host", "branch"])
               .groupBy("host", "template").agg(F.max_by("purity", F.size("branch")).alias("purity")))
    return open_.join(deepest.where(F.col("purity") < MIN_PURITY), ["host", "template"]).select("host", "path")


def judge_urls(pages: DataFrame, rules: dict[str, str], bad: str | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    ``rules`` maps rules to ``block`` or ``allow``; the longest that fits decides.  The other URLs
    are judged by their templates.  Known verdicts are those of the rules and, where no rule fits,
    the boolean column ``bad``, if given.  URLs that are null or lack ``://`` have an empty host and
    path.  Columns of ``pages`` with the names of new ones are replaced; all others stay, repeated
    rows too.  An empty table gives no rows.
    """
    new = ("host", "path", "rule", "verdict")
    label = free_name(pages, "label")
    rows = pages.withColumn(label, F.col(bad) if bad else F.lit(None).cast("boolean"))
    rows = rows.select(*(c for c in rows.columns if c.lower() not in new), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v == BLOCK)) for r, v in rules.items()), F.lit(None).cast("boolean"))
    rejected = rejected_paths(rows.select("host", "path", F.coalesce(by_rule, label).alias("bad")))
    flag = free_name(rows, "rejected")
    judged = rows.join(rejected.withColumn(flag, F.lit(True)), ["host", "path"], "left")
    verdict = F.when(F.coalesce(by_rule, label, flag, F.lit(False)), BLOCK).otherwise(ALLOW)
    return judged.select(*(c for c in pages.columns if c.lower() not in new), *new[:3], verdict.alias("verdict"))
