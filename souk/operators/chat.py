"""Chat: block lists, the chat word list, censoring and delivery verdicts.

A message is delivered as ``[BLOCKED]`` when its receiver blocks its sender;
otherwise every list word is masked wherever it occurs, even inside longer
words, longest word first (ties in code-point order), each on the text
masked so far.  Verdicts come in two forms: against the final state (a
batch re-check) and as of each message's arrival (seq order), where block
state is an as-of lookup per (receiver, sender) pair and words are those
whose validity interval holds the message's seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.times import parse_iso_utc
from souk.operators import wordlists as wl
from souk.operators.scanning import attach_candidates, censor

BLOCK_ACTIONS = ("block", "unblock")
BLOCKED_TEXT = "[BLOCKED]"
OUTPUT_COLUMNS = ["seq", "message_id", "sender", "receiver", "original_content", "filtered_content",
                  "was_blocked", "was_filtered", "timestamp"]


def counted_blocks(events: DataFrame) -> DataFrame:
    return events.filter(F.col("action").isin(*BLOCK_ACTIONS))


def blocked_pairs(events: DataFrame) -> DataFrame:
    """Pairs (user_id, blocked_user_id) whose last counted action is block.
    A max_by aggregate per pair, combined map-side."""
    return (counted_blocks(events).groupBy("user_id", "blocked_user_id")
            .agg(F.max_by("action", "seq").alias("last"))
            .filter(F.col("last") == "block").drop("last"))


def block_lists(events: DataFrame) -> DataFrame:
    return (blocked_pairs(events).groupBy("user_id")
            .agg(F.sort_array(F.collect_list("blocked_user_id")).alias("blocked"))
            .withColumn("blocked_count", F.size("blocked").cast("int")))


def chat_list(updates: DataFrame) -> DataFrame:
    """Active chat words: word, added_seq."""
    return wl.current_list(updates, wl.CHAT, with_position=False).select("word", "added_seq")


def chat_entries(words: DataFrame) -> DataFrame:
    """Censoring entries: rank 0 for all, so ties sort by code point."""
    return words.select("word", F.lit(0).cast("long").alias("rank"), *[c for c in words.columns if c in ("begins", "ends")])


def listed_spans(intervals: DataFrame) -> DataFrame:
    """Entries with the messages' numbers for which a word was listed: from after its add until its removal."""
    return chat_entries(intervals.select("word", (F.col("valid_from_seq") + 1).alias("begins"), (F.col("valid_to_seq") + 1).alias("ends")))


def censor_messages(messages: DataFrame, entries: DataFrame, as_of_seq: bool = False) -> DataFrame:
    """Add ``_censored`` struct(filtered, was_filtered) to each message."""
    df = attach_candidates(messages, F.array("content"), entries, "_words", inside=True, at=F.col("seq") if as_of_seq else None)
    return df.withColumn("_censored", censor(F.col("content"), F.col("_words"))).drop("_words")


def deliver(judged: DataFrame) -> DataFrame:
    """Output rows from messages with ``_blocked`` and ``_censored``."""
    blocked = F.coalesce(F.col("_blocked"), F.lit(False))
    return (judged.filter(blocked | F.col("content").isNotNull())
            .select("seq", "message_id", "sender", "receiver",
                    F.col("content").alias("original_content"),
                    F.when(blocked, F.lit(BLOCKED_TEXT)).otherwise(F.col("_censored.filtered")).alias("filtered_content"),
                    blocked.alias("was_blocked"),
                    F.when(blocked, F.lit(False)).otherwise(F.col("_censored.was_filtered")).alias("was_filtered"),
                    "timestamp"))


def moderate_current(messages: DataFrame, events: DataFrame, updates: DataFrame) -> DataFrame:
    """Every message against the final block lists and the final word list."""
    pairs = blocked_pairs(events).select(F.col("user_id").alias("_r"), F.col("blocked_user_id").alias("_s"),
                                         F.lit(True).alias("_blocked"))
    joined = messages.join(pairs, (messages["receiver"] == pairs["_r"]) & (messages["sender"] == pairs["_s"]), "left")
    entries = chat_entries(chat_list(updates))
    return deliver(censor_messages(joined, entries))


def block_state_as_of(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``_blocked``: whether the receiver blocked the sender as of the
    message, from counted events with a smaller seq.  Messages and events
    are unioned per pair (messages keep their columns) and the last event
    before each message is read with a running ``last(..., ignorenulls)``
    over the pair's seq order; no join back to the messages is needed."""
    ev = counted_blocks(events).select(F.col("user_id").alias("_r"), F.col("blocked_user_id").alias("_s"),
                                       F.col("seq").alias("_seq"), (F.col("action") == "block").alias("_act"),
                                       F.lit(False).alias("_is_msg"))
    msg = messages.select(*messages.columns, F.col("receiver").alias("_r"), F.col("sender").alias("_s"),
                          F.col("seq").alias("_seq"), F.lit(None).cast("boolean").alias("_act"),
                          F.lit(True).alias("_is_msg"))
    # An event with the message's own seq comes after it.
    w = Window.partitionBy("_r", "_s").orderBy("_seq", F.desc("_is_msg")).rowsBetween(Window.unboundedPreceding, -1)
    return (msg.unionByName(ev, allowMissingColumns=True)
            .withColumn("_blocked", F.coalesce(F.last("_act", ignorenulls=True).over(w), F.lit(False)))
            .filter(F.col("_is_msg"))
            .select(*messages.columns, "_blocked"))


def moderate_as_of(messages: DataFrame, events: DataFrame, updates: DataFrame) -> DataFrame:
    """Each message with blocks and words as they stood at its seq."""
    judged = block_state_as_of(messages, events)
    entries = listed_spans(wl.list_intervals(updates, wl.CHAT))
    return deliver(censor_messages(judged, entries, as_of_seq=True))


def moderate_with_histories(messages: DataFrame, blocks: DataFrame, words: DataFrame) -> DataFrame:
    """The same from what is remembered of each pair of users and of each word, instead of from all events.

    ``blocks(user_id, blocked_user_id, changes)`` and ``words(word, changes)``
    hold the changes by seq."""
    before = F.filter("changes", lambda change: change["seq"] < F.col("seq"))
    judged = messages.join(blocks, (F.col("receiver") == F.col("user_id")) & (F.col("sender") == F.col("blocked_user_id")), "left") \
        .withColumn("_blocked", F.coalesce(F.try_element_at(before, F.lit(-1))["active"], F.lit(False))).select(*messages.columns, "_blocked")
    edits = words.select("word", F.explode("changes").alias("change")).select(
        F.lit(wl.CHAT.name).alias("list_name"), "word", F.col("change.seq").alias("seq"), F.lit(None).cast("string").alias("timestamp"),
        F.when(F.col("change.active"), wl.CHAT.add).otherwise(wl.CHAT.remove).alias("action"))
    entries = listed_spans(wl.list_intervals(edits, wl.CHAT))
    return deliver(censor_messages(judged, entries, as_of_seq=True))


def daily_stats(delivered: DataFrame) -> DataFrame:
    day = F.to_date(parse_iso_utc("timestamp"))
    return (delivered.groupBy(day.alias("day"), "receiver")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if("was_blocked").alias("blocked"),
                 F.count_if("was_filtered").alias("censored"),
                 F.count_if(~F.col("was_blocked") & ~F.col("was_filtered")).alias("clean")))
