"""Conversation repair against a search over all edit sequences. All messages are made up."""

from __future__ import annotations

import itertools
import re

import pytest

from wayfarer.llm.turn_repair import apply_edits, cheapest_edits, faults, repair, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def best_by_search(initials: tuple[str, ...], found: tuple[str, ...]) -> tuple[int, str]:
    """Tries every edit of every turn, with up to two inserted messages in each gap."""
    insertions = ["", "u", "a", "ua", "au"]
    best = None
    for picks in itertools.product(*[("D", "K", "u", "a")] * len(initials)):
        for gaps in itertools.product(insertions, repeat=len(initials) + 1):
            cost, audit, result = 2 * len(gaps[0]), "I" * len(gaps[0]), gaps[0]
            for initial, fault, pick, gap in zip(initials, found, picks, gaps[1:]):
                if pick != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"D": 3, "K": 0}.get(pick, 2) + (pick != "D" and fault == "truncated") + 2 * len(gap)
                audit += (pick if pick in "DK" else "R") + "I" * len(gap)
                result += {"D": "", "K": initial}.get(pick, pick) + gap
            else:
                if SOUND.fullmatch(result) and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_equals_search_over_all_edits(length):
    kinds = [(r, f) for r in "sua " for f in ("", "truncated", "blank")]
    cases = list(itertools.product(kinds, repeat=length))
    for case in cases if length < 3 else cases[::40]:
        initials, found = tuple(r for r, _ in case), tuple(f for _, f in case)
        assert cheapest_edits(initials, found) == best_by_search(initials, found), case


def test_faults_and_edits_by_hand():
    roles = ["system", "user", "user", "assistant", "assistant"]
    texts = ["Be kind.", "Hello?", "Hello?", " \t", "Hi"]
    assert faults(roles, texts) == ["", "", "duplicate", "blank", "truncated"]
    got = repair(roles, texts)
    assert (got.cost, got.audit, got.illegal) == (7, "KKDDK", 2)
    assert got.repaired == [{"role": "system", "text": "Be kind."}, {"role": "user", "text": "Hello?"}, {"role": "assistant", "text": "Hi"}]
    assert apply_edits(["assistant", "user"], ["A.", "B."], "IKKI") == [
        {"role": "user", "text": ""}, {"role": "assistant", "text": "A."}, {"role": "user", "text": "B."}, {"role": "assistant", "text": ""},
    ]


def test_long_conversation():
    got = repair(["user", "assistant"] * 1500 + ["user"], [f"Line {i}." for i in range(3001)])
    assert got.cost == 2 and got.audit == "K" * 3001 + "I"


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "First."), (1, 4, "assistant", "Last."), (1, 2, None, "Lost."),
        (2, None, None, None), (None, 0, "user", "No id."), (None, 1, "assistant", "Still one."),
    ]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id bigint, turn bigint, role string, text string, cost int")
    got = {r["conv_id"]: r for r in repair_conversations(df).collect()}
    assert (got[1]["gaps"], got[1]["audit"], got[1]["cost"]) == (1, "KDK", 3)
    assert (got[2]["gaps"], got[2]["blank"], got[2]["audit"], got[2]["repaired"]) == (0, 1, "D", [])
    assert got[None]["audit"] == "KK"
    assert repair_conversations(df.limit(0)).count() == 0
