"""Finds faults in the turns of conversations and the cheapest edits that mend their order of roles.

A sound conversation is empty, or an optional system message followed by pairs of user and assistant
messages. Turns can be kept, given another role, deleted or preceded by an inserted empty message. The
cheapest sequence of edits is wanted, and the first in ASCII order among equally cheap ones.

Both wishes are one whole number. Its high digits are the cost; each of its low digits is an edit, the
first edit highest, and unused digits at the end are zero. The smaller number then is the cheaper sequence,
or the one that comes first. An ordinary minimum over a graph of (turn, last role) finds it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
EDITS = " DIKR"  # delete, insert, keep, change role: the position is the digit, in ASCII order
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
DIGIT_BITS = 3
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
# What the messages so far end with. A role can follow each of these:
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": (NOTHING,), "u": (NOTHING, SYSTEM, ASSISTANT), "a": (USER,)}
STATE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND_PAIRS = {"su", "ua", "au"}


@dataclass
class Repair:
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    repaired: list[dict]


def faults(roles: Sequence[str], texts: Sequence[str]) -> list[str]:
    """The first fault of each turn: blank, duplicate, truncated, or an empty string."""
    seen: set[tuple[str, str]] = set()
    out = []
    for role, text in zip(roles, texts):
        body = text.rstrip(SPACES)
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest_edits(initials: Sequence[str], found: Sequence[str]) -> tuple[int, str]:
    """Cost and letters of the best edits for turns with these role initials and faults."""
    low_bits = DIGIT_BITS * (2 * len(initials) + 2)
    low_part = (1 << low_bits) - 1

    def before(cost: int, edit: int, rest: int) -> int:
        """The number of a sequence that starts with ``edit`` and goes on with ``rest``."""
        low = rest & low_part
        return rest - low + (cost << low_bits) + (edit << (low_bits - DIGIT_BITS)) + (low >> DIGIT_BITS)

    closed = before(INSERT_COST, INSERT, 0)
    best = [0, before(INSERT_COST, INSERT, closed), closed, 0]
    for initial, fault in zip(reversed(initials), reversed(found)):
        here = [before(DELETE_COST, DELETE, rest) for rest in best]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault else 0
            choices = [(role, extra + REROLE_COST, REROLE) for role in "ua"]
            if initial in FOLLOWS:
                choices.append((initial, extra, KEEP))
            for role, cost, edit in choices:
                number = before(cost, edit, best[STATE[role]])
                for state in FOLLOWS[role]:
                    here[state] = min(here[state], number)
        after_user, after_assistant = before(INSERT_COST, INSERT, here[USER]), before(INSERT_COST, INSERT, here[ASSISTANT])
        best = [min(here[NOTHING], after_user), min(here[SYSTEM], after_user), min(here[USER], after_assistant), min(here[ASSISTANT], after_user)]
    digits = oct((best[NOTHING] & low_part) | 1 << low_bits)[3:]
    return best[NOTHING] >> low_bits, "".join(EDITS[int(d)] for d in digits.rstrip("0"))


def apply_edits(roles: Sequence[str], texts: Sequence[str], audit: str) -> list[dict]:
    """The messages that the edits leave."""
    out: list[dict] = []
    turns = iter(zip(roles, texts))
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        due = "assistant" if out and out[-1]["role"][:1] == "u" else "user"
        out.append({"role": role if edit == "K" else due, "text": text})
    return out


def repair(roles: Sequence[str], texts: Sequence[str]) -> Repair:
    """Faults and best edits of one conversation, its turns in order."""
    found = faults(roles, texts)
    initials = [r[:1] for r in roles]
    illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(initials, found)
    counts = [found.count(f) for f in ("blank", "duplicate", "truncated")]
    return Repair(*counts, illegal, cost, audit, apply_edits(roles, texts, audit))


REPAIR_TYPE = (
    "struct<blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, cost: bigint, audit: string, "
    "repaired: array<struct<role: string, text: string>>>"
)


def turn_gaps(turns: Column) -> Column:
    """Turn numbers missing between the first and the last one of an array."""
    different = F.size(F.array_distinct(F.array_compact(turns)))
    return F.coalesce(F.array_max(turns) - F.array_min(turns) + 1 - different, F.lit(0)).cast("bigint")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Returns ``gaps`` (missing turn numbers), counts of ``blank``, ``duplicate`` and ``truncated`` turns and of
    ``illegal`` role changes, the ``cost`` and letters (``audit``) of the best edits, and the ``repaired``
    messages. Rows go by turn, null turns first, then by role and text. A null role or text is one space.
    An empty table gives no rows. A conversation is handled whole, as its messages end up in one row.
    """

    @F.pandas_udf(REPAIR_TYPE)
    def repairs(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        names = list(Repair.__dataclass_fields__)
        return pd.DataFrame([vars(repair(r, t)) for r, t in zip(roles, texts)], columns=names)

    filled = {c: F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")}
    message = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", filled["role"], filled["text"])
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("messages"))
    found = grouped.select("conv_id", turn_gaps(F.col("messages.turn")).alias("gaps"), repairs("messages.role", "messages.text").alias("r"))
    return found.select("conv_id", "gaps", "r.*")
