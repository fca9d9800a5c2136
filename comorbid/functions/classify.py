"""Compile the rule set into built-in Spark column expressions.

Every diagnosis is classified into a packed *flag mask*: one bigint whose bit ``i`` is set
when the code sets flag ``i`` (see ``rules.FLAG_BIT``).  Pooling diagnoses is then a single
``bit_or`` aggregate, which Spark combines map-side, and the 30 indicators are bit tests on
the pooled mask.  Helpers expand a mask back into the 41 ``1``/NULL flag columns for the
operators that expose them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from comorbid.functions.rules import (
    ARMS,
    ARMS_BY_FLAG,
    FLAG_BIT,
    FLAGS,
    INDICATOR_RULES,
    INDICATORS,
    Arm,
    flags_bits,
)


def arm_condition(code: Column, arm: Arm) -> Column:
    """Boolean expression for one arm; ranges compare strings by code point."""
    if arm.kind == "range":
        lo, hi = arm.values
        return (code >= F.lit(lo)) & (code <= F.lit(hi))
    if arm.kind == "list":
        return code.isin(*arm.values)
    return code == F.lit(arm.values[0])


def flag_condition(code: Column, flag: str) -> Column:
    """Boolean expression that is true when the code sets the flag.

    Single codes and code lists of a flag are merged into one ``isin`` (a hash-set lookup
    once Catalyst turns it into ``InSet``); each range adds one pair of comparisons.
    """
    arms = ARMS_BY_FLAG[flag]
    codes = [v for a in arms if a.kind != "range" for v in a.values]
    parts = []
    if codes:
        parts.append(code.isin(*codes))
    parts.extend(arm_condition(code, a) for a in arms if a.kind == "range")
    return reduce(lambda a, b: a | b, parts)


def flag_mask(code: Column) -> Column:
    """Packed bigint of all 41 flags set by the code; 0 when it sets none."""
    bits = [
        F.when(flag_condition(code, f), F.lit(FLAG_BIT[f])).otherwise(F.lit(0)).cast("bigint")
        for f in FLAGS
    ]
    return F.coalesce(reduce(lambda a, b: a.bitwiseOR(b), bits), F.lit(0).cast("bigint"))


def mask_has(mask: Column, bits: int) -> Column:
    """True when any of the given bits is set in the mask (NULL mask counts as 0)."""
    return (F.coalesce(mask, F.lit(0).cast("bigint")).bitwiseAND(F.lit(bits)) != 0)


def flag_columns_from_mask(mask: Column) -> list[Column]:
    """The 41 flag columns, each 1 or NULL, named as in the rule set."""
    return [F.when(mask_has(mask, FLAG_BIT[f]), F.lit(1)).alias(f) for f in FLAGS]


def indicator_from_mask(mask: Column, feeders, cleared_by) -> Column:
    """0/1 indicator: any feeding flag set and the clearing (more severe) flag not set."""
    on = mask_has(mask, flags_bits(feeders))
    if cleared_by:
        on = on & ~mask_has(mask, FLAG_BIT[cleared_by])
    return F.when(on, F.lit(1)).otherwise(F.lit(0))


def indicator_columns_from_mask(mask: Column) -> list[Column]:
    """The 30 output indicators, each 0 or 1 and never NULL, in output order."""
    return [indicator_from_mask(mask, feeders, cleared).alias(name)
            for name, feeders, cleared in INDICATOR_RULES]


def flag_names_from_mask(mask: Column) -> Column:
    """Array of the names of the flags set in the mask, in rule order."""
    return F.array_compact(F.array(*[F.when(mask_has(mask, FLAG_BIT[f]), F.lit(f)) for f in FLAGS]))


def fed_indicator_names(mask: Column) -> Column:
    """Array of the indicators that some flag in the mask feeds, hierarchies ignored."""
    return F.array_compact(F.array(*[
        F.when(mask_has(mask, flags_bits(feeders)), F.lit(name))
        for name, feeders, _ in INDICATOR_RULES
    ]))


def indicator_mask_from_columns() -> Column:
    """Pack the 30 existing 0/1 indicator columns into an int; bit i is indicator i."""
    bits = [F.when(F.col(name) == 1, F.lit(1 << i)).otherwise(F.lit(0))
            for i, name in enumerate(INDICATORS)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def indicator_names_from_mask(mask: Column) -> Column:
    """Ascending (code point) array of indicator names whose bit is set in the int mask."""
    return F.array_sort(F.array_compact(F.array(*[
        F.when(mask.bitwiseAND(F.lit(1 << i)) != 0, F.lit(name))
        for i, name in enumerate(INDICATORS)
    ])))


def indicator_names() -> Column:
    """Ascending array of the names of the 30 indicator columns equal to 1."""
    return F.array_sort(F.array_compact(F.array(*[
        F.when(F.col(name) == 1, F.lit(name)) for name in INDICATORS
    ])))


def indicator_count() -> Column:
    """Number of the 30 indicator columns equal to 1."""
    return reduce(lambda a, b: a + b, [F.col(name) for name in INDICATORS]).cast("int")
