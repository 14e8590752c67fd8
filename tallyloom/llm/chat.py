"""Conversations as training examples, one for each reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<|", "|>\n", "</s>\n"
TURN = r"(?s)<\|(.*?)\|>\n(.*?)</s>\n"
# Where a backslash parts a control string: marks of this template and of others
# that a tokenizer might know.  One more joins those that a text has there.
PARTING = r"(?<=<){}(?=\\*(?:\||/?s>))|(?<=\|){}(?=\\*>)|(?<=\[){}(?=\\*/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` without control strings; ``unescaped`` gives it back exactly."""
    return F.regexp_replace(text, PARTING.format("", "", ""), r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, PARTING.format(r"\\", r"\\", r"\\"), "")


def reply_examples(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end, last) for each reply.

    ``turns`` has (conv_id, turn, role, text).  Each turn of ``reply_role`` gives
    one example: all turns up to and including it.  Only the reply itself, from
    ``loss_start`` to before ``loss_end`` in code points, is to be learnt; its
    closing mark is not.  ``example`` counts from 0.  Turns after the last reply
    come in a further example with nothing to learn, so every turn is in the
    ``last`` example of its conversation.

    Turns are taken in order, null ones first and equal ones by role and text;
    repeated rows are turns of their own.  Null roles and texts count as empty,
    rows with a null id as one conversation.
    """
    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    rows = turns.select("conv_id", "turn", empty("role"), empty("text"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    head = lambda t: F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(MIDDLE))
    parts = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), head(t).alias("head"), escaped(t["text"]).alias("body")))
    talks = talks.select("conv_id", parts.alias("parts"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["head"])
        end = start + F.length(part["body"])
        reply = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + len(CLOSE)).alias("at"), F.when(part["role"] == reply_role, F.array_append(state["replies"], reply)).otherwise(state["replies"]).alias("replies"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("replies"))
    whole = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "")
    talks = talks.select("conv_id", whole.alias("whole"), F.aggregate("parts", start, add).alias("found"))
    # The rest after the last reply, if any, is an example with an empty span.
    at, replies = F.col("found.at"), F.col("found.replies")
    closed = F.coalesce(F.try_element_at(replies, F.lit(-1))["end"] + len(CLOSE) == at, F.lit(False))
    rest = F.struct((at - len(CLOSE)).alias("start"), (at - len(CLOSE)).alias("end"))
    spans = F.when(closed, replies).otherwise(F.array_append(replies, rest))
    examples = talks.select("conv_id", "whole", at.alias("at"), F.posexplode(spans).alias("example", "span"))
    end = F.col("span.end") + len(CLOSE)
    return examples.select("conv_id", "example", F.left("whole", end).alias("text"), F.col("span.start").alias("loss_start"), F.col("span.end").alias("loss_end"), (end == F.col("at")).alias("last"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text as array<struct<role, text>>."""
    part = lambda group: F.regexp_extract_all(text, F.lit(TURN), F.lit(group))
    return F.transform(F.arrays_zip(part(1).alias("role"), part(2).alias("text")), lambda t: F.struct(unescaped(t["role"]).alias("role"), unescaped(t["text"]).alias("text")))


def learnt_text(text: Column, start: Column, end: Column) -> Column:
    """What an example's loss mask covers, as it was before it was escaped."""
    return unescaped(F.substring(text, start + 1, end - start))
