"""Reply trees against plain Python walks, and exact round trips of hostile texts (made up for the tests)."""

import random

from pyspark.sql import functions as F

from wayfarer.llm.reply_trees import escape, format_conversations, linear_messages, read_turns, trained_text, unescape

SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"


def test_escape_round_trip(spark):
    rng = random.Random(2)
    parts = ["<", "[", "\\", "|", "s>", "/s>", "INST]", "/INST]", "<SYS>>", "</SYS>>", "<|im_end|>", "é", "$1", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for row in df.select("t", "e", unescape(F.col("e")).alias("u")).collect():
        assert row.u == row.t
        assert not any(c in row.e for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def test_best_paths_equal_walks(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for conv in range(12):
        size = rng.choice([1, 2, 9, 40])
        parent = {i: (rng.choice([i - 1, i - 1, rng.randrange(i)]) if i else None) for i in range(size)}
        score = {i: round(rng.random(), 3) for i in parent}
        text = {i: f"{conv}.{i} <|im_end|>" for i in parent}
        role = {i: rng.choice(["user", "assistant"]) for i in parent}
        rows += [(conv, i, parent[i], role[i], text[i], score[i]) for i in parent]
        paths = []
        for leaf in set(parent) - set(parent.values()):
            path = [leaf]
            while parent[path[-1]] is not None:
                path.append(parent[path[-1]])
            paths.append((-sum(score[i] for i in path) / len(path), leaf, path[::-1]))
        for _, leaf, path in sorted(paths)[:2]:
            expected[conv, leaf] = ([(role[i], text[i]) for i in path], "".join(text[i] for i in path if role[i] == "assistant"))
    got = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), per_tree=2)
    got = got.select("conv_id", "leaf_id", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("loss")).collect()
    assert {(r.conv_id, r.leaf_id): ([tuple(t) for t in r.turns], r.loss) for r in got} == expected


def test_odd_rows(spark):
    rows = [(1, 5, 9, None, None, None), (1, 5, 9, None, None, None), (2, 1, 2, "user", "a", 1.0), (2, 2, 1, "user", "b", 1.0), (None, 1, None, "user", "x", 1.0)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit(1)).withColumn("back", F.lit("x"))
    assert [(r.conv_id, r.n_turns) for r in format_conversations(df).collect()] == [(1, 1)]
    assert format_conversations(df.limit(0)).count() == 0
    turns = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, "assistant", None)], "conv_id bigint, turn bigint, role string, text string")
    row = format_conversations(linear_messages(turns)).select(read_turns(F.col("formatted")).alias("t")).first()
    assert [tuple(x) for x in row.t] == [("assistant", ""), ("user", "a"), ("user", "b")]
