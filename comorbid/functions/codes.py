"""Column expressions that clean raw diagnosis code text.

Raw codes look like ``428.0, I50.9``: an ICD-9 code, usually followed by ICD-10 codes.
Two readings are supported:

``char5`` (the default)
    The first five characters of the raw text, then commas and spaces stripped from both
    ends.  This is the classic reading of the rule set.  It loses information: six-character
    codes (``427.31``) are cut to five, a leading space costs a character (``' 428.0'`` gives
    ``'428.'``) and only the first code of a list is looked at.

``full``
    The text before the first comma, spaces stripped at both ends, and dots removed from
    codes that start with an upper-case ``V`` (the rules write V codes without a dot).  It
    lets six-character rules and dotted V codes match.

All functions return built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("char5", "full")


def is_usable_code(raw: Column) -> Column:
    """True when the raw code text is present and not exactly ''.

    The test sees the raw text, so ``', '`` is usable even though it normalises to ''.
    NULL gives NULL, which a filter drops like False.
    """
    return raw != F.lit("")


def char5_code(raw: Column) -> Column:
    """First five characters (not bytes), then commas and spaces trimmed from both ends."""
    return F.btrim(F.substring(raw, 1, 5), F.lit(", "))


def full_code(raw: Column) -> Column:
    """Text before the first comma, U+0020 trimmed, dots dropped from upper-case V codes."""
    first = F.btrim(F.substring_index(raw, ",", 1), F.lit(" "))
    return F.when(first.startswith("V"), F.replace(first, F.lit("."), F.lit(""))).otherwise(first)


def normalized_code(raw: Column, mode: str = "char5") -> Column:
    if mode == "char5":
        return char5_code(raw)
    if mode == "full":
        return full_code(raw)
    raise ValueError(f"unknown code mode {mode!r}; expected one of {MODES}")
