"""Conversation repair against a search of all repairs, and on odd turns."""

import functools
import hashlib
import random

from tideline.llm.conversations import (
    _long_audit,
    checked_turns,
    conversation_audits,
    repair,
    repaired_turns,
    transcript_digests,
)

# the grammar of a chat: what may follow each state
MOVES = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}


def _all_repairs(codes, inserts=4):
    """Least (cost, audit) over every repair with a few insertions."""

    @functools.cache
    def rest(i, state, inserts):
        found = [(0, "")] if i == len(codes) and state in ("start", "assistant") else []
        turn = codes[i] if i < len(codes) else ""
        steps = [("D", 2, i + 1, state, inserts)] if turn else []
        for role, after in MOVES[state].items():
            if inserts and role != "s":
                steps.append(("I", 5, i, after, inserts - 1))
            if turn not in ("", "-") and (role != "s" or turn.lower() == "s"):
                same = turn.lower() == role
                steps.append(("K" if same else "R", (not same) + 5 * turn.isupper(), i + 1, after, inserts))
        for edit, cost, *to in steps:
            if after := rest(*to):
                found.append((after[0] + cost, edit + after[1]))
        return min(found, default=None)

    return rest(0, "start", inserts)


def test_repair_is_the_cheapest():
    rng = random.Random(13)
    for _ in range(1500):
        codes = "".join(rng.choice("suauauaUASo-") for _ in range(rng.randint(0, 9)))
        assert repair(codes)[:2] == _all_repairs(codes)


def test_long_conversations_are_repaired_alike():
    rng = random.Random(14)
    for size in (3, 60, 300):
        codes = "".join(rng.choice("uauauauaUso-") for _ in range(size))
        assert _long_audit(codes.replace("-", ""))[0] + 2 * codes.count("-") == repair(codes)[0]
    turns = "".join(rng.choice("uauauauUs") for _ in range(300))
    assert _long_audit(turns) == repair(turns)[:2]


def _audited(spark, rows, schema="conv_id long, turn long, role string, text string, place int, cost string"):
    checked = checked_turns(spark.createDataFrame(rows, schema))
    audits = conversation_audits(checked)
    digests = {r.conv_id: r.sha256 for r in transcript_digests(repaired_turns(checked, audits)).collect()}
    return {r.conv_id: r for r in audits.collect()}, digests


def test_odd_turns(spark):
    # made-up turns: nulls, repeats, a long text, clashing extra columns
    long = "tide " * 200_000 + "."
    rows = [(1, 1, "user", "Hi."), (1, 2, "assistant", long), (1, 5, "user", "Hi."), (1, None, "user", None),
            (2, 1, None, "Yes."), (2, 2, "assistant", "So."), (2, 2, "assistant", "So."),
            (3, None, "user", " \n"), (None, 1, "system", "Be kind."), (None, 2, "user", "Why?"), (None, 3, "assistant", "So")]
    audits, digests = _audited(spark, [(*r, 7, "x") for r in rows])
    found = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in audits.items()}
    assert found == {1: (2, 1, 1, 0, 1, 4, "DKKD"), 2: (0, 0, 1, 0, 2, 3, "RKD"), 3: (0, 1, 0, 0, 0, 2, "D"),
                     None: (0, 0, 0, 1, 0, 4, "RRD")}
    assert digests == {1: hashlib.sha256(f"user:Hi.\nassistant:{long}".encode()).hexdigest(),
                       2: hashlib.sha256(b"user:Yes.\nassistant:So.").hexdigest(),
                       None: hashlib.sha256(b"user:Be kind.\nassistant:Why?").hexdigest()}


def test_no_conversations(spark):
    assert _audited(spark, []) == ({}, {})
