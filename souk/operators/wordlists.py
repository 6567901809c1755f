"""Banned-word lists replayed from their edit log.

An edit log row names a list (``products`` or ``chat``), an action and a
word.  The dictionary key is the word lower-cased and trimmed; blank keys
are ignored.  Only the list's exact verbs count (``ADD``/``REMOVE`` for
products, ``add``/``remove`` for chat).  An add activates an inactive key,
a remove deactivates an active key, and anything else changes nothing; so
the state after an edit is simply that edit's verb, and an edit is
*effective* when its verb differs from the key's previous counted verb.

The current list is computed with aggregations only (last verb per key, the
last remove, the first add after it), which combine map-side and so stay
balanced even when one word receives most of the edits.  Interval and
outcome views need the previous verb of each edit and use a window per key.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.text import norm_key
from souk.functions.times import parse_iso_utc
from souk.operators.ordered import global_row_number


@dataclass(frozen=True)
class WordList:
    name: str
    add: str
    remove: str


# The two lists and the exact verbs each one accepts.
PRODUCTS = WordList("products", "ADD", "REMOVE")
CHAT = WordList("chat", "add", "remove")


def counted_edits(updates: DataFrame, wl: WordList, keep_blank: bool = False) -> DataFrame:
    """Edits of one list with a counted verb; adds ``key`` and ``is_add``."""
    df = (updates
          .filter((F.col("list_name") == wl.name) & F.col("action").isin(wl.add, wl.remove))
          .withColumn("key", norm_key("word"))
          .withColumn("is_add", F.col("action") == wl.add))
    return df if keep_blank else df.filter(F.col("key") != "")


def current_list(updates: DataFrame, wl: WordList, with_position: bool = True) -> DataFrame:
    """Active keys after all edits with the metadata of the activating add.

    Columns: word, added_seq, added_timestamp, source, request_id and, with
    ``with_position``, the 1-based insertion rank ``position``.
    """
    edits = counted_edits(updates, wl)
    state = (edits.groupBy("key")
             .agg(F.max_by("is_add", "seq").alias("active"),
                  F.max(F.when(~F.col("is_add"), F.col("seq"))).alias("last_remove"))
             .filter("active"))
    adds = edits.filter("is_add").select("key", "seq", "timestamp", "source", "request_id")
    activating = (adds.join(state, "key")
                  .filter(F.col("last_remove").isNull() | (F.col("seq") > F.col("last_remove")))
                  .groupBy("key")
                  .agg(F.min_by(F.struct("seq", "timestamp", "source", "request_id"), "seq").alias("a")))
    active = activating.select(
        F.col("key").alias("word"),
        F.col("a.seq").alias("added_seq"),
        F.col("a.timestamp").alias("added_timestamp"),
        F.col("a.source").alias("source"),
        F.col("a.request_id").alias("request_id"))
    if not with_position:
        return active
    return (global_row_number(active, ["added_seq", "word"], "position")
            .withColumn("position", F.col("position").cast("int")))


def effective_edits(updates: DataFrame, wl: WordList) -> DataFrame:
    """Counted edits that change the state, in seq order per key."""
    edits = counted_edits(updates, wl)
    prev = F.lag("is_add").over(Window.partitionBy("key").orderBy("seq"))
    return edits.withColumn("_prev", prev).filter(F.col("is_add") != F.coalesce("_prev", F.lit(False)))


def list_intervals(updates: DataFrame, wl: WordList) -> DataFrame:
    """One row per activation: [valid_from_seq, valid_to_seq) and times."""
    eff = effective_edits(updates, wl)
    nxt = Window.partitionBy("key").orderBy("seq")
    return (eff.withColumn("_to", F.lead(F.struct("seq", "timestamp")).over(nxt))
            .filter("is_add")
            .select(F.lit(wl.name).alias("list_name"),
                    F.col("key").alias("word"),
                    F.col("seq").alias("valid_from_seq"),
                    F.col("_to.seq").alias("valid_to_seq"),
                    parse_iso_utc("timestamp").alias("valid_from_ts"),
                    parse_iso_utc(F.col("_to.timestamp")).alias("valid_to_ts")))


def timed_entries(updates: DataFrame, wl: WordList) -> DataFrame:
    """The list as it stood at any time, by the edits' own times: word, rank,
    valid_from_ts and valid_to_ts (exclusive; null while it still holds).

    At a given time only edits made until then count; of these, the greatest
    seq decides whether a word is listed, and the first add since its last
    removal is its rank.  Edits without a readable time never count."""
    edits = counted_edits(updates, wl).withColumn("at", parse_iso_utc("timestamp")).filter("at is not null")
    states = edits.select("key", F.unix_micros("at").alias("at"), "seq", "is_add").groupBy("key").applyInPandas(
        _listed_spans, "word string, rank long, begins long, ends long")
    return states.select("word", "rank", F.timestamp_micros("begins").alias("valid_from_ts"), F.timestamp_micros("ends").alias("valid_to_ts"))


def _listed_spans(edits: pd.DataFrame) -> pd.DataFrame:
    """Fold one word's edits once, in the order of their times.

    A removal ends all adds before it, so only later ones wait in the heap, the first on top."""
    edits = edits.sort_values(["at", "seq"])
    adds, removed, spans = [], -1, []
    at, seq, is_add = (edits[c].tolist() for c in ("at", "seq", "is_add"))
    for i, now in enumerate(at):
        if is_add[i]:
            heapq.heappush(adds, seq[i])
        else:
            removed = max(removed, seq[i])
        while adds and adds[0] < removed:
            heapq.heappop(adds)
        if i + 1 < len(at) and at[i + 1] == now:
            continue
        rank = adds[0] if adds else None
        if spans and spans[-1][2] is None and spans[-1][0] != rank:
            spans[-1][2] = now
        if rank is not None and not (spans and spans[-1][2] is None):
            spans.append([rank, now, None])
    return pd.DataFrame({"word": edits["key"].iloc[0], "rank": [s[0] for s in spans], "begins": [s[1] for s in spans],
                         "ends": pd.array([s[2] for s in spans], "Int64")})


def plan_edits(updates: DataFrame, wl: WordList = PRODUCTS) -> DataFrame:
    """The list API's answer to each counted edit: 200 applied, 400 blank,
    409 add of an active key, 404 remove of an inactive key."""
    edits = counted_edits(updates, wl, keep_blank=True)
    prev = F.lag("is_add").over(Window.partitionBy("key").orderBy("seq"))
    was_active = F.coalesce(prev, F.lit(False))
    status = (F.when(F.col("key") == "", F.lit(400))
              .when(F.col("is_add") & was_active, F.lit(409))
              .when(~F.col("is_add") & ~was_active, F.lit(404))
              .otherwise(F.lit(200)))
    return (edits.withColumn("status", status)
            .select("seq", "action", F.col("key").alias("word"),
                    F.col("status").cast("int").alias("status"),
                    (F.col("status") == 200).alias("applied")))


def bulk_add_outcomes(updates: DataFrame, wl: WordList = PRODUCTS) -> DataFrame:
    """Per bulk add request: words added and skipped (active just before the
    request's first row, or repeated within the request), with totals."""
    edits = counted_edits(updates, wl)
    bulk = edits.filter((F.col("source") == "api-bulk") & F.col("is_add") & F.col("request_id").isNotNull())
    start = bulk.groupBy("request_id").agg(F.min("seq").alias("_start"))
    # As-of probe: the key's last counted verb strictly before the request's
    # first row.  Probes sort before an edit with the same seq.
    probes = (bulk.select("request_id", "key").distinct().join(start, "request_id")
              .select("request_id", "key", F.col("_start").alias("seq"), F.lit(1).alias("_probe")))
    events = edits.select("key", "seq", "is_add", F.lit(0).alias("_probe"))
    w = (Window.partitionBy("key").orderBy(F.col("seq"), F.col("_probe").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    state_before = (events.unionByName(probes, allowMissingColumns=True)
                    .withColumn("_active_before", F.coalesce(F.last("is_add", ignorenulls=True).over(w), F.lit(False)))
                    .filter(F.col("_probe") == 1)
                    .select("request_id", "key", "_active_before"))
    repeat = F.row_number().over(Window.partitionBy("request_id", "key").orderBy("seq")) > 1
    judged = (bulk.join(state_before, ["request_id", "key"])
              .withColumn("_skip", F.col("_active_before") | repeat))
    agg = judged.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.when(~F.col("_skip"), F.struct("seq", "key")))).alias("_added"),
        F.sort_array(F.collect_list(F.when(F.col("_skip"), F.struct("seq", "key")))).alias("_skipped"))
    return agg.select(
        "request_id",
        F.transform("_added", lambda s: s["key"]).alias("added"),
        F.transform("_skipped", lambda s: s["key"]).alias("skipped"),
        F.size("_added").cast("int").alias("total_added"),
        F.size("_skipped").cast("int").alias("total_skipped"))


def clear_list_edits(active: DataFrame, request_id: str, now_text: str) -> DataFrame:
    """Edits that empty a list: one REMOVE per active word, one request id."""
    return active.select(F.lit("REMOVE").alias("action"), "word",
                         F.lit("api-clear").alias("source"),
                         F.lit(request_id).alias("request_id"),
                         F.lit(now_text).alias("timestamp"))


# ------------------------------------------------------------ dictionaries

def dictionary_entries(words: DataFrame, rank_col: str) -> DataFrame:
    """Words with their rank, for ordering."""
    return words.select("word", F.col(rank_col).cast("long").alias("rank"))
