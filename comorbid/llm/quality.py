"""Line-first cleaning of documents.

Web text fails line by line: a good article carries a menu, a licence notice and a share
button.  So lines are judged first, by punctuation, navigation and boilerplate rules; failing
lines are removed, and a document is rejected only if too little of it is left, if it is too
short, or if it repeats itself too much.  Everything is computed by built-in functions on the
row that holds the text, and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comorbid.llm.common import packed, unpacked, words_of

#: Characters that ordinary prose hardly uses.
SYMBOLS = "#*$%&|<>"
#: Separators between the entries of a menu or a path of links.
NAVIGATION = "|»›•"
#: Notices that say nothing about a document's subject.
BOILERPLATE = (
    "all rights reserved", "licensed under", "released under the", "terms of use", "terms of service",
    "privacy policy", "cookie policy", "uses cookies", "enable javascript", "copyright ©", "(c) copyright",
)
#: A notice is a short line; longer lines may quote one.
BOILERPLATE_WORDS = 25
#: Separators or stray marks in a failing line, for each word.
MARKS_PER_WORD = 0.3
MIN_WORDS = 50
#: Largest share of words in repeated three-word windows, in percent.
MAX_REPEAT_PERCENT = 50
#: Largest share of characters that line cleaning may remove.
MAX_LOST = 0.5


def _occurrences(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{characters}]"))


def line_passes(line: Column) -> Column:
    """False for lines of menus, stray marks and notices; blank lines pass."""
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    menu = _occurrences(line, NAVIGATION) >= F.greatest(F.lit(2), words * MARKS_PER_WORD)
    marks = _occurrences(line, SYMBOLS) + F.regexp_count(line, F.lit("[!?]{2,}"))
    noisy = marks >= F.greatest(F.lit(2), words * MARKS_PER_WORD)
    notice = (words <= BOILERPLATE_WORDS) & F.lower(line).rlike(
        "|".join(b.replace("(", r"\(").replace(")", r"\)") for b in BOILERPLATE))
    return ~(menu | noisy | notice)


def repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more in the document.

    Windows are compared by 64-bit hash.  Sorting brings equal ones together, so the work stays
    near-linear in the length of the document.
    """
    n = F.greatest(F.size(words) - 2, F.lit(0))
    triples = F.slice(F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), n + 1).alias("b"),
                                   F.slice(words, F.lit(3), n).alias("c")), F.lit(1), n)
    hashed = F.sort_array(F.transform(triples, lambda t, i: F.struct(
        F.xxhash64(t["a"], t["b"], t["c"]).alias("h"), i.alias("i"))))
    return hashed


def _neighbours(values: Column) -> Column:
    """Each element with its follower."""
    n = F.greatest(F.size(values) - 1, F.lit(0))
    return F.arrays_zip(F.slice(values, F.lit(1), n).alias("x"), F.slice(values, F.lit(2), n).alias("y"))


def judge(documents: DataFrame) -> DataFrame:
    """``documents`` plus statistics, the cleaned text and the verdict.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``clean_text`` (lines that pass, in order), ``lost`` (share of characters
    removed), ``base_failed`` and ``kept``; a column of that name is replaced.  A null text counts
    as empty.  Empty and very short texts are rejected; repeated rows get equal verdicts, and an empty
    table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    out = documents.withColumns({"_words": words_of(text), "_lines": F.split(text, "\n", -1)})
    worded = F.filter("_lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": _occurrences(text, SYMBOLS).cast("long"),
        "clean_text": F.array_join(F.filter("_lines", line_passes), "\n"),
        "_worded": worded,
        "_hashed": repeated_words(F.col("_words")),
    })
    out = out.withColumns({
        "n_dup_lines": (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long"),
        "_twice": F.filter(_neighbours(F.col("_hashed")), lambda p: p["x"]["h"] == p["y"]["h"]),
    })
    starts = F.flatten(F.transform("_twice", lambda p: F.array(p["x"]["i"], p["y"]["i"])))
    out = out.withColumn("_starts", F.sort_array(F.array_distinct(starts)))
    steps = F.transform(_neighbours(F.col("_starts")), lambda p: F.least(F.lit(3), p["y"] - p["x"]))
    covered = F.aggregate(steps, F.lit(0), lambda a, x: a + x) + F.when(F.size("_starts") > 0, 3).otherwise(0)
    whole = F.greatest(F.length(text), F.lit(1))
    out = out.withColumns({
        "n_repeat_words": covered.cast("long"),
        "lost": (1 - F.length("clean_text") / whole).cast("double"),
    })
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    out = out.withColumn("base_failed", failed)
    out = out.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= MAX_LOST))
    return out.drop("_words", "_lines", "_worded", "_hashed", "_twice", "_starts")


def clean(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their failing lines removed and ``n_chars`` counted anew.

    Other columns stay as they are, whatever their names; an empty table gives no rows.
    """
    judged = judge(packed(documents))
    # Generated rather than filtered: a filter would be moved below the statistics and compute them again.
    passed = F.explode(F.when(F.col("kept"), F.array("clean_text")).otherwise(F.array().cast("array<string>")))
    return unpacked(judged.select("carried", passed.alias("text")), documents)
