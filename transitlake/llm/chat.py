"""Conversations as training texts with a loss mask, in Spark expressions only.

A message is ``<|role|>``, a line break, its text and ``<|/|>``.  Where texts
hold control strings of this or of another common template, a backslash after
their first character keeps them from being read as marks; one more is put
where there are some already, so the change can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: No role can look like these marks, as roles are URL-encoded.
END = "<|/|>\n"
#: Between the texts of two turns of one role in a row.
SAME_ROLE = "<|&|>\n"
#: What follows the first character of a control string, here and in other templates.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """(conv_id, text, pieces) for each conversation of ``conversations`` (conv_id, turn, role, text).

    Turns are put in order (equal turns by role, then text) and those of one
    role in a row share a message.  ``pieces`` (text, trained) add up to
    ``text``; the trained ones are what assistants say and carry the loss.  A
    null text counts as empty, a null role as an empty one; rows with a null
    conv_id make one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        merged = (i > 0) & (F.col("turns")[F.greatest(i - 1, F.lit(0))]["role"] == t["role"])
        last = (i == F.size("turns") - 1) | (F.col("turns")[F.least(i + 1, F.size("turns") - 1)]["role"] != t["role"])
        piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        return F.array(
            piece(F.when(merged, SAME_ROLE).otherwise(F.concat(F.lit("<|"), F.url_encode(t["role"]), F.lit("|>\n"))), F.lit(False)),
            piece(escaped(t["text"]), t["role"] == "assistant"),
            piece(F.when(last, END).otherwise(""), F.lit(False)),
        )

    parts = turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))
    return parts.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text"), "pieces")


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a formatted text was made from."""
    messages = F.filter(F.split(text, r"<\|/\|>\n"), lambda m: m != "")

    def turns(message: Column) -> Column:
        role = F.regexp_extract(message, r"(?s)^<\|(.*?)\|>\n", 1)
        body = F.substring(message, F.length(role) + 6, F.length(message))
        return F.transform(F.split(body, r"<\|&\|>\n"), lambda t: F.struct(F.url_decode(role).alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(messages, turns))
