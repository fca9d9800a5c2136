"""Conversation repair against a search through all edits; the turns are made up for the test."""

import hashlib
import heapq
import random
import re

from comorbid.llm.conversations import repair_conversations

DDL = "turn bigint, role string, conv_id bigint, text string, fault string, number int"


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "fine")
        seen.add((role, text))
    return out


def _plain(rows):
    """Dijkstra over (cost, audit) through prefixes of turns and of results."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    faults, heap, done = _faults(rows), [(0, "", 0, ())], set()
    while True:
        cost, audit, i, out = heapq.heappop(heap)
        roles = "".join(role[:1] or "-" for role, _ in out)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (i, roles[-1:]) in done or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        done.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, (*out, (role, ""))))
        if i < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, out))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, (*out, (rows[i][1] or " ", rows[i][2]))))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, (*out, (role, rows[i][2]))))
    turns = {t for t, _, _ in rows if t is not None}
    initials = [(r or " ")[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(4)
    chats = {i: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", None]),
                  rng.choice(["Yes.", "No!", "Why", "Is it? ", " \n", "", None, "So it is.", "é\U0001F600"])) for _ in range(rng.randint(1, 9))]
             for i in range(300)}
    chats[300] = [(t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(30000)]
    rows = [(t, r, i, x, "kept out", 7) for i, chat in chats.items() for t, r, x in chat]
    rng.shuffle(rows)
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, DDL)).collect()}
    assert found.keys() == chats.keys()
    assert found.pop(300)[5:7] == (2 + 2, "I" + "K" * 30000 + "I")
    for i, got in found.items():
        assert got == _plain(chats[i]), chats[i]


def test_no_turns_and_no_key(spark):
    assert repair_conversations(spark.createDataFrame([], DDL)).count() == 0
    row, = repair_conversations(spark.createDataFrame([(0, "user", None, "Hello.", "", 0), (1, "assistant", None, "Hello!", "", 0)], DDL)).collect()
    assert row.conv_id is None and row.audit == "KK" and row.cost == 0
