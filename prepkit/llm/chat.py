"""Conversations as training examples, one for every assistant turn.

An example is the conversation up to an assistant turn: the turns before it as context, its own text
as the only part that is trained on. Turns are marked in the text with control strings, and the same
strings inside a turn's text are escaped so that they can be told apart and restored. Everything runs
as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turn(role: Column, text: Column) -> Column:
    """One marked turn. A line feed in a role is marked as well, since the first one ends the role."""
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"), escape(text), F.lit(END))


def read_turns(text: Column) -> Column:
    """The turns of formatted text as ``array<struct<role, text>>``: the inverse of :func:`format_turn`."""

    def turn(marked: Column) -> Column:
        role = F.substring_index(marked, "\n", 1)
        reply = F.substr(marked, F.length(role) + 2, F.length(marked) - F.length(role) - 1 - len(END))
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(reply).alias("text"))

    marked = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(marked, 2, F.size(marked)), turn)


def _examples(conversations: DataFrame) -> DataFrame:
    """The result of :func:`chat_examples` with ``alone``, which tells rows without a ``conv_id`` apart."""
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone")
    turns = F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    whole = conversations.select("conv_id", alone, "turn", "role", "text").groupBy("conv_id", "alone").agg(turns.alias("turns"))
    places = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (F.get("turns", i - 1)["role"] == "assistant") | (i == F.size("turns")))
    # Turns are marked before the explosion, once per conversation and not once per example.
    marked = whole.select("conv_id", "alone", F.transform("turns", lambda t: format_turn(t["role"], t["text"])).alias("marked"), places.alias("places"))
    rows = marked.select("conv_id", "alone", "marked", F.posexplode("places").alias("example", "place"))
    own = F.get("marked", F.col("place") - 1)
    opening = START + "assistant\n"
    is_reply = F.startswith(own, F.lit(opening))
    before = F.array_join(F.slice("marked", F.lit(1), F.col("place") - 1), "")
    return rows.select(
        "conv_id", "alone", "example",
        F.concat(before, F.when(is_reply, F.lit(opening)).otherwise(own)).alias("context"),
        F.when(is_reply, F.substr(own, F.lit(len(opening) + 1), F.length(own) - len(opening) - len(END))).alias("target"),
    )


def chat_examples(conversations: DataFrame) -> DataFrame:
    """``(conv_id, example, context, target)`` from ``conversations (conv_id, turn, role, text)``.

    Each assistant turn gives one example, numbered from 0. ``context`` holds all turns before it and
    the opening of its own; ``target`` is its text, the only part to train on. Turns after the last
    reply, or a conversation without one, give a last row with a null ``target``, so no text is lost.

    Turns are ordered by number, then role and text. Null roles and texts count as empty, a turn
    without a number comes first, repeated rows are repeated turns, and each row without a ``conv_id``
    is a conversation of its own. Other columns are ignored."""
    return _examples(conversations).drop("alone")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from them.

    The turns come from the last example, which holds the whole conversation; the trained text is the
    target of each example in order. ``formatted_chars`` counts the characters of all examples."""
    examples = _examples(conversations)
    text = F.concat("context", F.coalesce(F.concat("target", F.lit(END)), F.lit("")))
    held = examples.groupBy("conv_id", "alone").agg(
        F.max_by(text, "example").alias("last"),
        F.array_sort(F.collect_list(F.when(F.col("target").isNotNull(), F.struct("example", unescape(F.col("target")).alias("text"))))).alias("targets"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    trained = F.array_join(F.transform("targets", lambda t: t["text"]), "")
    return held.select("conv_id", read_turns(F.col("last")).alias("turns"), trained.alias("trained"), "formatted_chars").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
