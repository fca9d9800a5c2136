"""SQL text for the rule set, for stating results in plain SQL (for example in DuckDB).

The Spark operators classify distinct codes into a packed bit mask; the SQL statements
built here use the plain relational form instead: one ``CASE`` per flag on every linked
row, ``MAX`` per hospital stay and ``CASE`` merges for the indicators.  The two agree only
if the bit arithmetic, the pooling and the joins are right, which is what tests compare.
"""

from __future__ import annotations

from comorbid.functions.rules import ARMS_BY_FLAG, FLAGS, INDICATOR_RULES, INDICATORS


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def char5_sql(raw: str = "icd9code") -> str:
    return f"trim(substring({raw}, 1, 5), ', ')"


def full_sql(raw: str = "icd9code") -> str:
    first = f"trim(split_part({raw}, ',', 1), ' ')"
    return f"(CASE WHEN starts_with({first}, 'V') THEN replace({first}, '.', '') ELSE {first} END)"


def code_sql(mode: str, raw: str = "icd9code") -> str:
    return char5_sql(raw) if mode == "char5" else full_sql(raw)


def flag_condition_sql(code: str, flag: str) -> str:
    parts = []
    for arm in ARMS_BY_FLAG[flag]:
        if arm.kind == "range":
            parts.append(f"({code} BETWEEN {_quote(arm.values[0])} AND {_quote(arm.values[1])})")
        else:
            parts.append(f"{code} IN ({', '.join(_quote(v) for v in arm.values)})")
    return " OR ".join(parts)


def flag_columns_sql(code: str = "code") -> str:
    """``CASE WHEN ... THEN 1 END AS flag`` for all 41 flags, comma-separated."""
    return ",\n  ".join(f"CASE WHEN {flag_condition_sql(code, f)} THEN 1 END AS {f}" for f in FLAGS)


def max_flags_sql() -> str:
    return ",\n  ".join(f"MAX({f}) AS {f}" for f in FLAGS)


def indicator_columns_sql(prefix: str = "") -> str:
    """The 30 indicators from 41 pooled 1/NULL flag columns, each 0 or 1."""
    out = []
    for name, feeders, cleared in INDICATOR_RULES:
        any_on = " OR ".join(f"{prefix}{f} = 1" for f in feeders)
        if cleared:
            expr = f"CASE WHEN {prefix}{cleared} = 1 THEN 0 WHEN {any_on} THEN 1 ELSE 0 END"
        else:
            expr = f"CASE WHEN {any_on} THEN 1 ELSE 0 END"
        out.append(f"CAST({expr} AS INTEGER) AS {name}")
    return ",\n  ".join(out)


def render(template: str, mode: str = "char5") -> str:
    """Fill the placeholders of a SQL template.

    ``{code}`` the normalised code of ``icd9code``; ``{flags}`` 41 flag columns of ``code``;
    ``{max_flags}`` their MAX aggregates; ``{flag_list}`` the 41 names; ``{indicators}`` the
    30 indicator columns from pooled flags; ``{indicator_list}`` the 30 names.
    """
    return (template.replace("{code}", code_sql(mode))
            .replace("{flags}", flag_columns_sql("code"))
            .replace("{max_flags}", max_flags_sql())
            .replace("{flag_list}", ", ".join(FLAGS))
            .replace("{indicators}", indicator_columns_sql())
            .replace("{indicator_list}", ", ".join(INDICATORS))
            .replace("{indicator_sum}", " + ".join(INDICATORS)))
