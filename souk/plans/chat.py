"""Jobs over chat messages, block events and the chat word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import chat as C
from souk.operators.searches import first_delivery
from souk.plans.common import table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (table(spark, tables_dir, "chat_messages"), table(spark, tables_dir, "block_events"),
            table(spark, tables_dir, "word_updates"))


def chat_block_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom each user blocks after all block and unblock events."""
    return C.block_lists(table(spark, tables_dir, "block_events"))


def censor_chat_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message text with current chat words masked anywhere they occur."""
    messages = table(spark, tables_dir, "chat_messages").filter(F.col("content").isNotNull())
    entries = C.chat_entries(C.chat_list(table(spark, tables_dir, "word_updates")))
    return C.censor_messages(messages, entries).select(
        "seq", "message_id", F.col("_censored.filtered").alias("filtered_content"),
        F.col("_censored.was_filtered").alias("was_filtered"))


def chat_moderation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message judged with blocks and words as they stood at its arrival."""
    return C.moderate_as_of(*_inputs(spark, tables_dir))


def moderate_chat_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message judged against the final block lists and word list."""
    return C.moderate_current(*_inputs(spark, tables_dir))


def chat_moderation_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and receiver: messages, blocked, censored, clean."""
    return C.daily_stats(chat_moderation(spark, tables_dir))


def dedupe_chat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first delivery (smallest seq) of each chat message id."""
    return first_delivery(table(spark, tables_dir, "chat_messages"), "message_id", "seq")
