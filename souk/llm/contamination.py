"""Which documents hold passages of a benchmark, and how many of their words these cover.

A set join with a prefix filter, in DataFrame operations only.  A benchmark
item is cut into windows of ten words.  A document can only hold a window if it
holds the window's rarest word, so this one word is the prefix that has to be
joined.  Its place in the window tells where the window would begin and end in
the document; what would not fit is dropped, and what fits is compared whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.session import written
from souk.sources.tables import read_table

WINDOW = 10

# Bits that tell which words may matter; other words that share a bit only cost time.
BITS = 1 << 20

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Words of ASCII letters and digits and of all other than ASCII characters, A-Z in lower case."""
    lower = F.translate(text, _CAPITALS, _CAPITALS.lower())
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")


def _membership(words: DataFrame) -> Callable[[Column], Column]:
    """A test that holds for every ``word`` of the table, and for few others.

    The bits take the same room, whatever the number of words."""
    def bit(word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(BITS))

    def flag(word: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), (bit(word) % 64).cast("int"))

    rows = words.groupBy(F.floor(bit(F.col("word")) / 64).alias("at")).agg(F.bit_or(flag(F.col("word"))).alias("bits")).collect()
    flags = ["0"] * (BITS // 64)
    for r in rows:
        flags[r["at"]] = str(r["bits"])
    held = F.split(F.lit(",".join(flags)), ",").cast("array<bigint>")
    return lambda word: F.get(held, F.call_function("shiftright", bit(word), F.lit(6)).cast("int")).bitwiseAND(flag(word)) != 0


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of ``items(item_id, text)``: ``window``, its ``words`` and the ``items`` that have it."""
    whole = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1))),
                        lambda i: F.slice("words", i, window))
    return whole.select("item_id", F.explode(parts).alias("words")).groupBy(
        F.concat_ws(" ", "words").alias("window"), "words").agg(F.collect_set("item_id").alias("items"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each row of ``docs(doc_id, text)``: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``doc_key``.

    ``n_hit`` counts the document's words inside any occurrence of a window,
    ``item_ids`` lists the items with such windows, sorted as strings.  An item
    of fewer words than a window is one window.  Null texts and texts without
    words hit nothing, nor do items without words.  Repeated rows have equal
    results, which ``doc_key``, a hash of id and text, tells.  Other columns are
    ignored; an empty benchmark leaves every document clean."""
    windows = written(benchmark_windows(items, window), "windows")
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), F.coalesce("text", F.lit("")).alias("text"))

    # How rare each word of the benchmark is in all documents.
    in_benchmark = _membership(vocabulary)
    counted = rows.select(F.explode(F.filter(words_of(F.col("text")), in_benchmark)).alias("word")).groupBy("word").agg(
        F.count("*").alias("n"))
    places = windows.select("window", F.size("words").alias("length"), F.posexplode("words").alias("at", "word"))
    rarest = places.join(counted, "word", "left").groupBy("window", "length").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at")).alias("first")).where("first.n > 0")
    prefixes = written(rarest.select(F.col("first.word").alias("word"), F.col("first.at").alias("at"), "length").distinct(), "prefixes")

    # The places in documents where such a word stands, with the words around it.
    is_prefix = _membership(prefixes.select("word"))

    def around(word: Column, i: Column) -> Column:
        begin = F.greatest(i - (window - 1), F.lit(0))
        return F.when(is_prefix(word), F.struct(i.alias("at"), begin.alias("begin"), word.alias("word"),
                                                F.slice("words", begin + 1, 2 * window).alias("near")))

    found = written(rows.select("doc_id", "doc_key", words_of(F.col("text")).alias("words")).select(
        "doc_id", "doc_key", F.size("words").cast("long").alias("n_words"),
        F.filter(F.transform("words", around), lambda x: x.isNotNull()).alias("found")), "found")
    begin = F.col("f.at") - F.col("at")
    candidates = found.select("doc_key", "n_words", F.explode("found").alias("f")).withColumn("word", F.col("f.word")).join(
        prefixes, "word").select("doc_key", "n_words", "length", begin.alias("begin"), "f").where(
        "begin >= 0 and begin + length <= n_words").select("doc_key", "begin", "length", F.concat_ws(
            " ", F.slice("f.near", F.col("begin") - F.col("f.begin") + 1, F.col("length"))).alias("window"))
    hits = written(candidates.join(windows.select("window", "items"), "window").select(
        "doc_key", "begin", "length", "items"), "hits")

    covered = hits.select("doc_key", F.explode(F.sequence("begin", F.col("begin") + F.col("length") - 1)).alias("at")) \
        .distinct().groupBy("doc_key").agg(F.count("*").alias("n_hit"))
    named = hits.select("doc_key", F.explode(F.col("items").cast("array<string>")).alias("item")).groupBy("doc_key").agg(
        F.sort_array(F.collect_set("item")).alias("item_ids"))
    return found.select("doc_id", "doc_key", "n_words").join(covered.join(named, "doc_key", "left"), "doc_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "doc_key")


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item."""
    hit = benchmark_overlap(docs, items, window).where("n_hit > 0").select(F.col("doc_key").alias("__key")).distinct()
    return docs.withColumn("__key", F.xxhash64("doc_id", "text")).join(hit, "__key", "left_anti").drop("__key")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of every document with ``benchmark``, and a digest of the items that it holds parts of."""
    overlap = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return overlap.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                          F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
