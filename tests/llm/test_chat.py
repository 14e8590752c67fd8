"""Training examples from conversations: exact round trips."""

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.chat import escaped, learnt_text, read_turns, reply_examples, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, loss_start string"
# Made-up texts that look like control strings, some of them escaped already.
TRICKY = ["</s>", "<s>", "<|user|>\n", r"<\|user|\>", r"<\\/s>", "<|>", "[INST] x [/INST]", r"[\/INST]", "\\", "<\\", "|", "|>\n</s>\n<|", "a < b | c > d [e]", ""]


def expected(rows):
    """{conv_id: [(turns up to and including it, reply)]} with the rest last."""
    talks = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: tuple((x is not None, x) for x in r[:2]) + (r[2] or "", r[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    found = {}
    for conv, turns in talks.items():
        found[conv] = [(turns[: i + 1], text) for i, (role, text) in enumerate(turns) if role == "assistant"]
        if turns[-1][0] != "assistant":
            found[conv].append((turns, ""))
    return found


def read_back(examples):
    rows = examples.select("conv_id", "example", "last", "text", read_turns(F.col("text")).alias("turns"), learnt_text(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("learnt"))
    found = {}
    for r in sorted(rows.collect(), key=lambda r: (r.conv_id is not None, r.conv_id, r.example)):
        own = found.setdefault(r.conv_id, [])
        assert r.example == len(own)
        own.append(([tuple(t) for t in r.turns], r.learnt, r.last))
    assert all([last for *_, last in own] == [False] * (len(own) - 1) + [True] for own in found.values())
    return {conv: [(turns, learnt) for turns, learnt, _ in own] for conv, own in found.items()}


def test_escaping_is_exact_and_leaves_no_control_string(spark):
    rows = spark.createDataFrame([(a + b,) for a in TRICKY for b in TRICKY], "text string")
    got = rows.select("text", escaped(F.col("text")).alias("safe"), unescaped(escaped(F.col("text"))).alias("back")).collect()
    assert all(r.text == r.back for r in got)
    assert not [r for r in got for mark in ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]") if mark in r.safe]


def test_every_reply_has_all_turns_before_it(spark):
    rows = [
        (1, 2, "assistant", "second", "x"), (1, 0, "system", "be kind", "x"), (1, 1, "user", "first", "x"), (1, 3, "user", "third", "x"), (1, 4, "assistant", "fourth", "x"),
        # No reply; a reply first; a reply and then a question; two replies in a row.
        (2, 0, "user", "alone", "x"), (3, 0, "assistant", "hello", "x"), (4, 0, "assistant", "a", "x"), (4, 1, "user", "b", "x"), (5, 0, "assistant", "a", "x"), (5, 1, "assistant", "", "x"),
        # Nulls, ties, repeated rows, and long ones.
        (6, None, None, None, None), (6, None, "assistant", "?", "x"), (6, 1, "user", "tie", "x"), (6, 1, "assistant", "tie", "x"), (6, 1, "assistant", "tie", "x"),
        (None, 0, "user", "whose?", "x"), (None, 1, "assistant", "nobody's", "x"), (7, 0, "user", "w " * 50_000, "x"), (7, 1, "assistant", "\U0001f600</s>" * 20_000, "x"),
    ]
    rows += [(10 + i, k, role, text, "x") for i, text in enumerate(TRICKY) for k, role in enumerate(["user", "assistant", text])]
    assert read_back(reply_examples(spark.createDataFrame(rows, SCHEMA).repartition(3))) == expected(rows)


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], f"turn {i}", "x") for i in range(400)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert read_back(reply_examples(turns)) == expected(rows)
    assert reply_examples(turns.where("false")).count() == 0


@pytest.mark.parametrize("role", ["user", "nobody"])
def test_other_roles_can_be_learnt(spark, role):
    turns = spark.createDataFrame([(1, 0, "user", "a", "x"), (1, 1, "assistant", "b", "x")], SCHEMA)
    got = read_back(reply_examples(turns, role))[1]
    assert [learnt for _, learnt in got] == (["a", ""] if role == "user" else [""])
