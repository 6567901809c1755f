"""Format conversations for training, with a mask of the text that counts towards the loss.

A conversation becomes one string::

    <|im_start|>user
    What is 2 + 2?<|im_end|>
    <|im_start|>assistant
    4<|im_end|>

Turns of the same role in a row share a message, with ``<|im_next|>`` between
them.  A control string inside a text gets a backslash after its ``<``, and one
more if it has some already, so what was said can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT, LINE = "<|im_start|>", "<|im_end|>\n", "<|im_next|>", "<|im_line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns(conv_id, turn, role, text)``: ``conv_id``, ``segments``, ``formatted``.

    ``segments`` are the formatted string in parts, each marked whether it is
    ``loss`` text, which the texts of assistants are and nothing else.  Turns are
    ordered by number, then role and text; turns without a number come first.
    A null role or text counts as empty, a null ``conv_id`` is a conversation of
    its own, and repeated rows are turns of their own.  Other columns are ignored."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("turns", i - 1)["role"])
        opening = F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        mark = F.when(i == 0, opening).when(before == t["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), opening))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")))

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return sorted_turns.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), last).alias("segments")) \
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    messages = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda m: m != "")

    def turns(message: Column) -> Column:
        head = F.substring_index(message, "\n", 1)
        role = unescape(F.replace(head, F.lit(LINE), F.lit("\n")))
        body = F.substr(message, F.length(head) + 2, F.length(message) - F.length(head) - 1 - len(END))
        return F.transform(F.split(body, r"<\|im_next\|>"), lambda text: F.struct(
            role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what can be read back from formatted conversations."""
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
