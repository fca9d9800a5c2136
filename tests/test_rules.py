"""Integrity of the rule set: counts of flags, arms and dead arms, and range bounds."""

from comorbid.functions.rules import ARMS, ARMS_BY_FLAG, FLAGS, INDICATOR_RULES, INDICATORS, flags_of_code


def test_counts():
    assert len(FLAGS) == 41
    assert len(ARMS) == 243
    kinds = [a.kind for a in ARMS]
    assert kinds.count("code") == 160
    assert kinds.count("range") == 82
    assert kinds.count("list") == 1
    assert len(INDICATORS) == 30
    assert all(f in FLAGS for _, feeders, cleared in INDICATOR_RULES for f in feeders)


def _dead_for_char5(arm):
    """No code of at most five characters can match the arm."""
    if arm.kind in ("code", "list"):
        return all(len(v) > 5 for v in arm.values)
    lo, hi = arm.values
    return len(lo) == 6 and len(hi) == 6 and lo[:5] == hi[:5]


def test_dead_arms_and_never_set_flags():
    dead = [a for a in ARMS if _dead_for_char5(a)]
    assert len(dead) == 113
    never = [f for f in FLAGS if all(_dead_for_char5(a) for a in ARMS_BY_FLAG[f])]
    assert sorted(never) == sorted(["htnpreg", "htnwochf", "htnwchf", "hrenworf", "hrenwrf",
                                    "hhrwohrf", "hhrwchf", "hhrwrf", "hhrwhrf", "ohtnpreg", "ulcer"])


def test_range_bounds_inclusive_and_string_ordered():
    for arm in ARMS:
        if arm.kind != "range":
            continue
        lo, hi = arm.values
        assert lo <= hi
        assert arm.flag in flags_of_code(lo)
        assert arm.flag in flags_of_code(hi)
    assert "chf" not in flags_of_code("428")      # bare 428 sorts below 428.0
    assert "aids" not in flags_of_code("42")      # dropped leading zero
    assert "aids" in flags_of_code("042")
    assert "renlfail" in flags_of_code("V4511") and "renlfail" not in flags_of_code("V45.11")
