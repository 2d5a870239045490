"""Chat training text from reply trees, in DataFrame operations only.

Messages point to the message they answer. Every path from a root to a leaf is a conversation; the
best-scored ones of each tree are formatted. Paths are enumerated by self-joins that double the
distance they cover, so a thread of ``n`` messages takes about ``log2(n)`` of them, twice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.tables import stored

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What follows the first character of a control string: of this template, and of other common ones,
# whose tokenizers would read them inside a text too.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Breaks control strings by a backslash after their first character. Strings that are already
    broken get one more backslash, so that ``unescape`` restores every text."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undoes ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def linear_messages(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``): each answers the one
    before it. Turns with the same number are ordered by role and text."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("bigint")
    numbered = turns.select("conv_id", "role", "text", place.alias("message_id"))
    return numbered.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0))


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` root-to-leaf paths with the highest mean score in each conversation.

    Takes ``conv_id``, ``message_id``, ``parent_id`` and ``score`` (null counts as 0); returns
    ``conv_id``, ``leaf_id``, ``message_id`` and ``back``, the distance from the leaf. A parent that does
    not exist makes a root. Messages that answer each other in a circle have no root and are left out.
    """
    links = messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = links.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    jump = links.join(known, ["conv_id", "parent_id"], "left").select(
        "conv_id",
        F.col("message_id").alias("node"),
        F.when(F.col("known"), F.col("parent_id")).alias("up"),
        F.col("score").alias("total"),
        F.lit(1).cast("bigint").alias("length"),
    )
    jumps = [stored(jump, "jumps")]
    most = math.ceil(math.log2(jumps[0].count() + 1)) + 1
    while len(jumps) <= most and not jumps[-1].where("up is not null").isEmpty():
        last = jumps[-1]
        above = last.select("conv_id", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("length").alias("steps"))
        # Messages whose root is reached are done; only the others take part in the next join.
        further = last.where("up is not null").join(above, ["conv_id", "up"], "left").select(
            "conv_id",
            "node",
            F.col("next").alias("up"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("length") + F.coalesce("steps", F.lit(0))).alias("length"),
        )
        jumps.append(stored(further.unionByName(last.where("up is null")), "jumps"))

    answered = jumps[0].where("up is not null").select("conv_id", F.col("up").alias("node")).distinct()
    leaves = jumps[-1].where("up is null").join(answered, ["conv_id", "node"], "left_anti")
    order = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("length")), "node")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_tree)

    # From each chosen leaf the longest jump comes first; every place reached then takes the next shorter one.
    reached = chosen.select("conv_id", F.col("node").alias("leaf_id"), "node", F.lit(0).cast("bigint").alias("back"))
    for level in range(len(jumps) - 2, -1, -1):
        here = F.struct("node", "back")
        there = F.struct(F.col("up").alias("node"), (F.col("back") + (1 << level)).alias("back"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))
        further = jumps[level].where("up is not null").select("conv_id", "node", "up")
        reached = reached.join(further, ["conv_id", "node"], "left")
        reached = reached.select("conv_id", "leaf_id", F.explode(both).alias("at")).select("conv_id", "leaf_id", "at.*")
    return reached.withColumnRenamed("node", "message_id")


def format_conversations(messages: DataFrame, per_tree: int = 1, trained_role: str = "assistant") -> DataFrame:
    """Formats the best paths of each reply tree, one row per path.

    Takes ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Returns ``conv_id``,
    ``leaf_id``, ``n_turns``, ``formatted`` and ``segments``: the same text in pieces, with ``loss`` set on the
    words that the model should learn, which are the texts of ``trained_role``. Null roles and texts
    count as empty. Of rows that repeat a message id one is used. Rows without a conversation or message
    id are left out; other columns are ignored.
    """
    content = F.struct("parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "score")
    usable = messages.where("conv_id is not null and message_id is not null")
    messages = usable.groupBy("conv_id", "message_id").agg(F.min(content).alias("m")).select("conv_id", "message_id", "m.*")
    messages = stored(messages, "messages")
    turns = best_paths(messages, per_tree).join(messages.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = F.array(
        piece(F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END)), F.lit(False)),
        piece(escape(F.col("text")), F.col("role") == trained_role),
        piece(F.lit(TURN_END), F.lit(False)),
    )
    turns = turns.select("conv_id", "leaf_id", F.struct((-F.col("back")).alias("place"), pieces.alias("pieces")).alias("turn"))
    paths = turns.groupBy("conv_id", "leaf_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: t["pieces"]))
    paths = paths.select("conv_id", "leaf_id", F.size("turns").cast("bigint").alias("n_turns"), segments.alias("segments"))
    return paths.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    turns = F.split(formatted, r"<\|im_end\|>", -1)
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)
    cut = lambda t: F.split(F.substring(t, len(TURN_START) + 1, 1 << 30), r"<\|im_sep\|>", 2)
    return F.transform(F.transform(turns, cut), lambda t: F.struct(unescape(t[0]).alias("role"), unescape(t[1]).alias("text")))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
