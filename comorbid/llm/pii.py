"""Personal data in texts, found by format and then by context.

Formats come first: e-mail and internet addresses, card and phone numbers, and long keys.  They
miss identifiers of unknown form, so the entities found this way serve as seeds.  The words
before a seed are a lexical pattern.  Patterns and the identifiers they introduce form a graph
across all documents, which is scored in turns: a pattern is as good as the share of its
identifiers that are trusted, and it trusts an unknown one as far as the best other pattern before it
is good, so that no pattern can speak for itself.  Patterns that stay above the threshold then mark
the other identifiers they introduce, which serve as seeds in turn until nothing new is found.

The graph is built twice to stay thin next to the text.  First only identifier-like words, those
with several digits, take part; this finds every pattern that can become good.  Then whatever
follows these patterns joins: short numbers, user names, codes of letters, digits in spaced
groups.  They mean other things elsewhere, so they count for their pattern alone.  Plain words
among them speak against it and are never trusted themselves, yet a pattern that stays good marks
them too.  Identifiers leave their document as hashes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Container, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comorbid.llm.common import free_name, packed, stored, unpacked

KINDS = ("email", "ip", "card", "phone")
#: Found by format too, but not among the four basic kinds.
SECRET = "secret"
#: Words of context in a pattern, and how far before an identifier they may begin.
CONTEXT_WORDS, CONTEXT_CHARS = 2, 80
#: Digits that make a word look like an identifier, alone and next to letters.
MIN_DIGITS, MIN_DIGITS_MIXED = 5, 3
TURNS = 3
#: A pattern is used if it introduces this many different identifiers and this share is trusted.
MIN_SUPPORT, MIN_CONFIDENCE = 3, 0.6
#: With more other followers than this for each identifier-like one, a pattern stays below the threshold.
MAX_OTHERS = 1 / MIN_CONFIDENCE - 1
#: Patterns that a task holds at once, each of at most ``CONTEXT_CHARS``; more are applied in several passes.
MAX_PATTERNS = 200_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive digits, at the start of a run only: the same matches as without, in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_KEY = re.compile(r"(?<![0-9A-Za-z])(?=[a-f]*[0-9])[0-9a-f]{32,}(?![0-9A-Za-z])")
_DIGITS = re.compile(r"[0-9]+")
_WORD = re.compile(r"\S+")
_GROUPS = re.compile(r"[0-9]{1,4}(?:\x20[0-9]{1,4})+(?![^\W_])")
#: Between a name and a value without space, as in ``id=7``.
_JOINT = re.compile(r"[:=][\"'`(\[{<]*(?=[^\s:=/])")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and domain, found from each @ outwards."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, (end := domain.end())
        at = text.find("@", at + 1)


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def formatted(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every entity that its format gives away, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found + [(SECRET, *m.span()) for m in _KEY.finditer(text)]


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A word without the marks around it, or all of the spaced groups of digits that it begins."""
    while start < end and not text[start].isalnum():
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    groups = _GROUPS.match(text, start)
    return start, max(end, groups.end()) if groups else end


def _apart(spans: Iterator[tuple], taken: list[tuple[str, int, int]]) -> Iterator[tuple]:
    """Those of ``spans``, in order of their start, that touch neither ``taken`` ones nor each other."""
    held, k, last = sorted((a, b) for _, a, b in taken), 0, 0
    for span in spans:
        a, b = span[:2]
        while k < len(held) and held[k][1] <= a:
            k += 1
        if last <= a < b and (k == len(held) or held[k][0] >= b):
            last = b
            yield span


def _many_digits(word: str) -> bool:
    n = len(_digits(word))
    return n >= MIN_DIGITS or n >= MIN_DIGITS_MIXED and any(map(str.isalpha, word))


def identifier_like(text: str) -> Iterator[tuple[int, int]]:
    """Words and spaced groups with several digits, without the marks around them."""
    end = 0
    for run in _DIGITS.finditer(text):
        if run.start() < end:
            continue
        start, end = run.span()
        while start and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        a, b = _trimmed(text, start, end)
        end = max(end, b)
        if _many_digits(text[a:b]):
            yield a, b


def introduced(text: str, patterns: Container[str], lasts: Container[str]) -> Iterator[tuple[int, int, str]]:
    """``(start, end, pattern)`` of whatever follows one of ``patterns``; ``lasts`` are their last words."""
    words = text.lower().split()
    after = [i for i, w in enumerate(words[:-1], 1) if w in lasts and i > 1 and f"{words[i - 2]} {w}" in patterns]
    places = {m.end() for m in _JOINT.finditer(text)}
    if after:
        starts = [m.start() for m in _WORD.finditer(text)]
        places.update(starts[i] for i in after)
    for start in sorted(places):
        if (pattern := pattern_before(text, start)) in patterns:
            yield *_trimmed(text, start, _WORD.match(text, start).end()), pattern


def pattern_before(text: str, start: int) -> str | None:
    """The words before an identifier, in lower case; opening marks next to it don't count."""
    words = text[max(0, start - CONTEXT_CHARS):start].rstrip("\"'`([{<").lower().split()
    return " ".join(words[-CONTEXT_WORDS:]) if len(words) >= CONTEXT_WORDS else None


_LINK = pa.schema([("kind", pa.string()), ("pattern", pa.string()), ("instance", pa.int64()), ("plain", pa.bool_())])
_LINK_DDL = "kind string, pattern string, instance bigint, plain boolean"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("by_format", pa.bool_())]))
_MORE = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("kind", pa.string())]))
_SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
                      T.StructField("by_format", T.BooleanType())])


def _hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word.lower().encode()) - (1 << 63)


def _links(documents: DataFrame, finder: Callable[[], Callable[[str], Iterator[tuple]]]) -> DataFrame:
    """The links that a task's own ``finder()`` sees in its texts, different ones in each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder()
        for batch in batches:
            links = {link for text in batch.column(0) for link in find(text.as_py() or "")}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*links) if links else [()] * 4, _LINK.types)], schema=_LINK)
    return documents.select("text").mapInArrow(run, _LINK_DDL)


def _surveyed(text: str) -> Iterator[tuple]:
    """Links of seeds, with their kind, and of identifier-like words without one."""
    seeds = formatted(text)
    for kind, a, b in [*seeds, *((None, a, b) for a, b in _apart(identifier_like(text), seeds))]:
        if pattern := pattern_before(text, a):
            yield kind, pattern, _hash(text[a:b]), False


def _others(patterns) -> Callable[[], Callable[[str], Iterator[tuple]]]:
    """Links of the other followers of the broadcast ``patterns``, until they have ruled a pattern out."""
    def finder():
        supports, lasts = patterns.value
        open_, seen = dict(supports), {}

        def find(text: str) -> Iterator[tuple]:
            found = list(introduced(text, open_, lasts))
            for a, b, pattern in _apart(found, formatted(text)) if found else ():
                word = text[a:b]
                if pattern not in open_ or _many_digits(word):
                    continue
                others, instance = seen.setdefault(pattern, set()), _hash(f"{pattern} {word}")
                if instance not in others:
                    others.add(instance)
                    yield None, pattern, instance, word.isalpha() and word[1:] == word[1:].lower()
                    if len(others) > MAX_OTHERS * open_[pattern]:
                        del open_[pattern], seen[pattern]
        return find
    return finder


def _introduce(place: int, patterns):
    """Add what the broadcast ``patterns`` introduce in the text, column number ``place``, to the last column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, lasts = patterns.value
        for batch in batches:
            found = [[*before, *({"first": a, "last": b, "kind": kinds[p]} for a, b, p in introduced(text.as_py() or "", kinds, lasts))]
                     for text, before in zip(batch.column(place), batch.column(batch.num_columns - 1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, _MORE)], batch.schema.names)
    return run


def _mark(place: int, patterns):
    """Batches with the text, column number ``place``, and the last column replaced by the spans of both kinds."""
    def spans(text: str, before: list[dict]) -> list[dict]:
        kinds, lasts = patterns.value
        seeds = formatted(text)
        more = [(s["first"], s["last"], s["kind"]) for s in before]
        more += [(a, b, kinds[p]) for a, b, p in introduced(text, kinds, lasts)] if kinds else []
        return [*({"kind": kind, "first": a, "last": b, "by_format": True} for kind, a, b in seeds),
                *({"kind": kind, "first": a, "last": b, "by_format": False} for a, b, kind in _apart(sorted(more), seeds))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([spans(t.as_py() or "", b) for t, b in zip(batch.column(place), batch.column(batch.num_columns - 1).to_pylist())], _SPANS)
            names = [*batch.schema.names[:place], *batch.schema.names[place + 1:-1], "spans"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], *batch.columns[place + 1:-1], found], names)
    return run


def _scores(links: DataFrame) -> DataFrame:
    """``(pattern, score, support, kind)`` after ``TURNS`` turns; ``kind`` is the usual one of its known identifiers."""
    best_first = Window.partitionBy("instance").orderBy(F.desc("passed"), "pattern")
    for turn in range(TURNS):
        scores = links.groupBy("pattern").agg(F.avg("trust").alias("score"), F.count("*").alias("support"), F.mode("kind", True).alias("kind"))
        if turn == TURNS - 1:
            return scores
        # One chance identifier says little, so thin patterns pass on less trust than broad ones.
        passed = scores.select("pattern", (F.col("score") * F.col("support") / (F.col("support") + 1)).alias("passed"))
        unknown = links.where("kind is null and not plain").select("pattern", "instance").join(passed, "pattern")
        # The two best patterns hold the best one other than any given pattern.
        best = (unknown.withColumn("place", F.row_number().over(best_first)).where("place <= 2").groupBy("instance")
                .agg(F.max(F.when(F.col("place") == 1, F.col("pattern"))).alias("first"), F.max("passed").alias("best"),
                     F.max(F.when(F.col("place") == 2, F.col("passed"))).alias("second")))
        others = F.coalesce(F.when(F.col("pattern") == F.col("first"), F.col("second")).otherwise(F.col("best")), F.lit(0.0))
        trust = F.when(F.col("kind").isNotNull() | F.col("plain"), F.col("trust")).otherwise(others)
        links = stored(links.join(best, "instance", "left").select("pattern", "instance", "plain", "kind", trust.alias("trust")), "pii")


def good_patterns(links: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """``(pattern, kind, support)`` of the patterns that introduce mostly trusted identifiers.

    ``links`` has ``kind`` (null for candidates), ``pattern``, ``instance`` and ``plain``, true for
    words of letters only, in lower case but for the first.  Identifiers of
    a good pattern become known, with its kind, and may make further patterns good;
    this goes on until no identifier is new.
    """
    links = links.groupBy("pattern", "instance").agg(F.max("kind").alias("kind"), F.max("plain").alias("plain"))
    links = stored(links.withColumn("trust", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)), "pii")
    while True:
        good = (F.col("support") >= min_support) & (F.col("score") >= MIN_CONFIDENCE) & F.col("kind").isNotNull()
        patterns = stored(_scores(links).where(good).select("pattern", "kind", "score", "support"), "pii")
        found = links.where("kind is null and not plain").select("pattern", "instance").join(patterns.drop("support"), "pattern")
        found = stored(found.groupBy("instance").agg(F.max(F.struct("score", "kind")).alias("best")), "pii")
        if found.isEmpty():
            return patterns.select("pattern", "kind", "support")
        links = stored(links.join(found, "instance", "left").select(
            "pattern", "instance", "plain", F.when(F.col("plain"), F.col("kind")).otherwise(F.coalesce("kind", "best.kind")).alias("kind"),
            F.when(F.col("kind").isNull() & ~F.col("plain") & F.col("best").isNotNull(), 1.0).otherwise(F.col("trust")).alias("trust")), "pii")


def _shared(patterns: DataFrame, value: str) -> list:
    """``value`` by pattern and the patterns' last words, for all tasks, in parts of bounded size."""
    parts = max(1, math.ceil(patterns.count() / MAX_PATTERNS))
    shared = []
    for part in range(parts):
        values = {r.pattern: r[value] for r in patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(parts)) == part).collect()}
        shared.append(patterns.sparkSession.sparkContext.broadcast((values, {p.split()[-1] for p in values})))
    return shared


def find_entities(documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` without ``text``, and ``spans``.

    ``spans`` is an array of ``kind``, ``first``, ``last`` (code points, end exclusive) and
    ``by_format``, false for what only a pattern gives away; a column of that name is replaced.  A
    null or empty text has none, equal texts have equal ones, and an empty table gives no rows.
    ``documents`` is read three times, more often if there are very many patterns.
    """
    links = stored(_links(documents, lambda: _surveyed), "pii")
    # Other followers raise no score above the threshold, but two identifiers may become three.
    for hopeful in _shared(good_patterns(links, min_support=2), "support"):
        if hopeful.value[0]:
            links = links.union(_links(documents, _others(hopeful)))
    *first, last = _shared(good_patterns(links), "kind")
    documents = documents.drop("spans")
    place, more = documents.columns.index("text"), free_name(documents, "more")
    marked = documents.withColumn(more, F.array().cast("array<struct<first:bigint,last:bigint,kind:string>>"))
    for patterns in first:
        marked = stored(marked.mapInArrow(_introduce(place, patterns), marked.schema), "pii")
    schema = T.StructType([*(f for f in documents.schema.fields if f.name != "text"), T.StructField("spans", T.ArrayType(_SPAN))])
    return marked.mapInArrow(_mark(place, last), schema)


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with each entity in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Overlapping entities become one, named after the first.  Null texts stay null; ``n_chars``, if
    there, is counted anew.  Repeated rows are treated alike, other columns stay as they are, and an
    empty table gives no rows.
    """
    rows = stored(packed(documents).withColumn("row", F.monotonically_increasing_id()), "pii")
    spans = find_entities(rows.select("row", "text")).where(F.size("spans") > 0)
    joined = rows.join(spans, "row", "left")
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last"), s["kind"].alias("kind"))))

    def add(state, s):
        fresh = s["first"] >= state["at"]
        between = F.substring("text", (state["at"] + 1).cast("int"), (s["first"] - state["at"]).cast("int"))
        label = F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.struct(F.greatest(state["at"], s["last"]).alias("at"),
                        F.when(fresh, F.concat(state["parts"], F.array(between, label))).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit([]).cast("array<string>").alias("parts"))
    text = F.aggregate(ordered, start, add, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring("text", (s["at"] + 1).cast("int"), F.length("text"))))
    return unpacked(joined.withColumn("text", F.coalesce(text, F.col("text"))), documents)
