"""Finding, counting and masking list words in text and tags.

A text is only tested against words that may occur in it.  Every word has an
anchor, its longest run of letters and digits.  A text can hold the word only
if the anchor is one of its own tokens (or, for words that count inside others,
part of a token).  An equi-join of distinct tokens and anchors finds these
candidates, so the cost of a row does not grow with the list.  The candidates
reach the row as one array, longest word first, and their patterns decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.text import stars, substring_pattern, tokens, ustrip, whole_word_pattern
from souk.operators.ordered import last_known
from souk.session import written

# Anchor of words without letters and digits: they are candidates for every text.
NO_ANCHOR = ""


def _anchor(word: Column) -> Column:
    longest = F.array_max(F.transform(tokens(word), lambda t: F.struct(F.length(t).alias("n"), t.alias("t"))))
    return F.coalesce(longest["t"], F.lit(NO_ANCHOR))


def _anchors_inside(vocabulary: DataFrame, anchors: DataFrame) -> DataFrame:
    """(token, anchor) for every anchor that is part of a token; only parts as long as some anchor are looked up."""
    lengths = sorted(r["n"] for r in anchors.select(F.length("anchor").alias("n")).distinct().collect())
    token = F.col("token")

    def parts(n: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(token) - n + 1), lambda i: F.substring(token, i, n))

    fitting = F.filter(F.lit(lengths).cast("array<int>"), lambda n: n <= F.length(token))
    return (vocabulary.select("token", F.explode(F.array_distinct(F.flatten(F.transform(fitting, parts)))).alias("anchor"))
            .join(anchors, "anchor", "left_semi"))


def _listed_at(held: DataFrame, spans: DataFrame) -> DataFrame:
    """``held`` words that were listed at ``_at``, with the ``rank`` they had then.

    Each time that is asked for a word looks up the last span that began until
    then, so a word that was listed many times costs no more than its edits."""
    begun = spans.where("ends is null or begins < ends").select("word", F.col("begins").alias("_at"), F.struct("rank", "ends").alias("span"))
    asked = held.select("word", "_at").distinct()
    both = begun.unionByName(asked, allowMissingColumns=True).withColumn("asks", F.col("span").isNull())
    known = last_known(both, ["_at", "asks"], "span", "last", ["word"]).where(
        "asks and last is not null and (last.ends is null or _at < last.ends)")
    # A few MB of files hold many rows of few words.  By that size Spark would collect them on its driver, so they are sorted instead.
    return held.hint("merge").join(known.select("word", "_at", "last.rank"), ["word", "_at"])


def attach_candidates(df: DataFrame, texts: Column, entries: DataFrame, name: str,
                      inside: bool = False, at: Column | None = None) -> DataFrame:
    """Add ``name``: the list words that may occur in the array ``texts``, longest first, then by rank and word.

    ``entries`` has word and rank.  With ``at``, it has a row for each span in
    which a word was listed, from ``begins`` until before ``ends`` (null: it still
    is), and only words listed at the row's ``at`` are candidates.  With ``inside``,
    words also count within longer ones.  Rows without candidates get an empty array."""
    fixed = ["word"] if at is not None else ["word", "rank"]
    # Read from a table, a list of usual size is known to be small, and no token travels to be compared with it.
    words = written(entries.select(*fixed, _anchor(F.col("word")).alias("anchor")).distinct(), "list-words")
    own = F.flatten(F.transform(F.coalesce(texts, F.array().cast("array<string>")),
                                lambda t: F.coalesce(tokens(t), F.array().cast("array<string>"))))
    keyed, keys = df.withColumn("_texts", F.xxhash64(texts)), ["_texts"]  # texts that share a hash only share candidates
    if at is not None:
        keyed, keys = keyed.withColumn("_at", at), ["_texts", "_at"]
    places = keyed.select(*keys, F.explode(F.array_distinct(F.array_append(own, F.lit(NO_ANCHOR)))).alias("token"))
    if inside:
        parts = written(_anchors_inside(places.select("token").distinct(), words.select("anchor").distinct()), "tokens-with-words")
        places = places.join(parts, "token")
    else:
        places = places.withColumnRenamed("token", "anchor")
    held = places.join(words, "anchor").select(*keys, *fixed).distinct()
    if at is not None:
        held = _listed_at(written(held, "words-in-texts"), entries)
    entry = F.struct((-F.length("word")).alias("_longest"), "rank", "word")
    found = held.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias(name))
    return keyed.join(found, keys, "left").drop(*keys).withColumn(name, F.coalesce(
        F.transform(name, lambda e: F.struct(e["word"].alias("word"))), F.array().cast("array<struct<word:string>>")))


# ------------------------------------------------------------------ finding

def _hits(text: Column, lowered: Column, e: Column) -> Column:
    return F.when(F.instr(lowered, e["word"]) > 0, F.regexp_count(text, whole_word_pattern(e["word"]))).otherwise(F.lit(0))


def find_in_text(text: Column, words: Column) -> Column:
    """Whole-word hits of each word in a text.

    Returns array<struct<word, n>> of words with n > 0, in the order of
    ``words``; null when the text is null.
    """
    lowered = F.lower(text)
    found = F.transform(words, lambda e: F.struct(e["word"].alias("word"), _hits(text, lowered, e).cast("int").alias("n")))
    return F.when(text.isNotNull(), F.filter(found, lambda h: h["n"] > 0))


def find_in_tags(tags: Column, words: Column) -> Column:
    """Hits in tags: each tag lower-cased and trimmed (blank tags skipped); a
    tag equal to a word counts 1, otherwise the word's whole-word hits.

    Returns array<struct<word, n>> in tag order, then in the order of ``words``.
    """
    def per_tag(t: Column) -> Column:
        tag = F.lower(ustrip(t))
        return F.transform(words, lambda e: F.struct(
            e["word"].alias("word"),
            F.when((tag == "") | tag.isNull(), F.lit(0))
             .when(tag == e["word"], F.lit(1))
             .otherwise(_hits(tag, tag, e)).cast("int").alias("n")))

    nested = F.transform(F.coalesce(tags, F.array().cast("array<string>")), per_tag)
    return F.filter(F.flatten(nested), lambda h: h["n"] > 0)


def summarize(hits: Column) -> Column:
    """struct(has_profanity, profanity_count, banned_words_found) of hits."""
    count = F.aggregate(hits, F.lit(0), lambda acc, h: acc + h["n"])
    words = F.array_distinct(F.transform(hits, lambda h: h["word"]))
    return F.when(hits.isNull(), F.lit(None).cast(
        "struct<has_profanity:boolean,profanity_count:int,banned_words_found:array<string>>")).otherwise(
        F.struct((count > 0).alias("has_profanity"), count.cast("int").alias("profanity_count"),
                 words.alias("banned_words_found")))


def combine(text_scan: Column, tag_scan: Column) -> Column:
    """OR of flags, sum of counts, description words then new tag words."""
    t = F.coalesce(text_scan, F.struct(F.lit(False).alias("has_profanity"), F.lit(0).alias("profanity_count"),
                                       F.array().cast("array<string>").alias("banned_words_found")))
    return F.struct(
        (t["has_profanity"] | tag_scan["has_profanity"]).alias("has_profanity"),
        (t["profanity_count"] + tag_scan["profanity_count"]).cast("int").alias("profanity_count"),
        F.array_distinct(F.concat(t["banned_words_found"], tag_scan["banned_words_found"])).alias("banned_words_found"))


# ------------------------------------------------------------------ masking

def mask_words(text: Column, words: Column) -> Column:
    """Mask every whole-word, case-blind hit of each word of ``words``, in
    that order, by '*' repeated the word's length, on the text masked so
    far.  Null text stays null."""
    def step(acc: Column, w: Column) -> Column:
        return F.regexp_replace(acc, whole_word_pattern(w), stars(F.length(w)))

    return F.when(text.isNotNull(), F.aggregate(F.coalesce(words, F.array().cast("array<string>")), text, step))


def censor(text: Column, words: Column) -> Column:
    """Substring censoring: each word in the order of ``words`` replaces every
    case-blind occurrence in the text masked so far by '*' × its length.

    Returns struct(filtered, was_filtered); null for null text.
    """
    init = F.struct(text.alias("t"), F.lit(False).alias("f"))

    def step(acc: Column, e: Column) -> Column:
        pattern = substring_pattern(e["word"])
        hit = (F.instr(F.lower(acc["t"]), e["word"]) > 0) & F.regexp_like(acc["t"], pattern)
        return F.when(hit, F.struct(F.regexp_replace(acc["t"], pattern, stars(F.length(e["word"]))).alias("t"),
                                    F.lit(True).alias("f"))).otherwise(acc)

    out = F.aggregate(words, init, step)
    return F.when(text.isNotNull(), F.struct(out["t"].alias("filtered"), out["f"].alias("was_filtered")))
