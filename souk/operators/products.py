"""Product records: validation, keyed log encoding, the current catalogue,
price summaries and the banned-word gate.

The gate scans ``description`` and ``tags`` (never the name).  Any hit
rejects the record; a null description is an error when the list in force
is not empty.  ``gate_products`` judges against one dictionary for all rows
(the current list) or, with ``as_of``, against the list in force at each
record's arrival, using the words' validity intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.operators import wordlists as wl
from souk.operators.ordered import row_number_within, running_max_before
from souk.operators.scanning import (attach_candidates, combine, find_in_tags, find_in_text,
                                     mask_words, summarize)
from souk.functions.text import preview
from souk.schemas import PRODUCT_FIELDS
from souk.session import written

REQUIRED_FIELDS = PRODUCT_FIELDS  # every field of the product schema is required


def validate(products: DataFrame) -> DataFrame:
    """Add ``reasons`` (missing required fields, in schema order) and ``valid``."""
    checks = []
    for f in REQUIRED_FIELDS:
        if f == "price":
            checks.append(F.when(F.col("price").isNull(), F.lit("missing:price")))
            checks.append(F.when(F.col("price").isNotNull() & F.col("price.amount").isNull(),
                                 F.lit("missing:price.amount")))
            checks.append(F.when(F.col("price").isNotNull() & F.col("price.currency").isNull(),
                                 F.lit("missing:price.currency")))
        else:
            checks.append(F.when(F.col(f).isNull(), F.lit(f"missing:{f}")))
    reasons = F.array_compact(F.array(*checks))
    return products.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def log_values(products: DataFrame, partitions: int = 3) -> DataFrame:
    """JSON values keyed by product id, with the log partition of each; null fields are left out."""
    value = F.to_json(F.struct(*[F.col(f) for f in PRODUCT_FIELDS]), {"ignoreNullFields": "true"})
    return products.select(
        F.col("product_id").alias("key"), value.alias("value"),
        F.pmod(F.hash(F.col("product_id")), F.lit(partitions)).cast("int").alias("partition"),
        "_source_file", "position", "_arrived_at")


def keyed_log(products: DataFrame, partitions: int = 3) -> DataFrame:
    """JSON values keyed by product id over ``partitions`` log partitions.

    The partition is a hash of the key, so one product's records share a
    partition and keep their arrival order; offsets count from 0 per
    partition in arrival order.
    """
    keyed = log_values(products, partitions)
    numbered = row_number_within(keyed, ["_arrived_at", "_source_file", "position"], "offset", group=["partition"])
    return numbered.withColumn("offset", F.col("offset") - 1).select(*keyed.columns, "offset")


def latest_versions(products: DataFrame) -> DataFrame:
    """Latest record per product_id: greatest updated_at (null lowest), then
    later file arrival, then larger position.  A max_by aggregate, so it
    combines map-side and a hot product id does not stall one task."""
    rank = F.struct(F.col("updated_at").isNotNull().alias("_has"), F.col("updated_at").alias("_u"),
                    F.col("_arrived_at").alias("_a"), F.col("position").alias("_p"),
                    F.col("_source_file").alias("_f"))
    cols = PRODUCT_FIELDS + ["_source_file", "position", "_arrived_at"]
    rec = F.struct(*[F.col(c) for c in cols])
    return (products.filter(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.max_by(rec, rank).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in cols]))


def price_stats(catalogue: DataFrame) -> DataFrame:
    rows = catalogue.filter(F.col("category").isNotNull() & F.col("price").isNotNull()
                            & F.col("price.amount").isNotNull() & F.col("price.currency").isNotNull())
    return (rows.groupBy("category", F.col("price.currency").alias("currency"))
            .agg(F.count(F.lit(1)).alias("products"),
                 F.min("price.amount").alias("min_amount"),
                 F.max("price.amount").alias("max_amount"),
                 F.avg("price.amount").alias("avg_amount"),
                 F.count_if(F.col("stock.available") > 0).alias("in_stock")))


def price_quantiles(products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of amount per category."""
    rows = products.filter(F.col("category").isNotNull() & F.col("price.amount").isNotNull())
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("price.amount", [0.5, 0.9], accuracy).alias("q"))
            .select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


# ------------------------------------------------------------------ gate

def current_entries(updates: DataFrame) -> DataFrame:
    """Current product list as dictionary entries ranked by insertion."""
    return wl.dictionary_entries(wl.current_list(updates, wl.PRODUCTS, with_position=False), "added_seq")


def interval_entries(updates: DataFrame) -> DataFrame:
    """Every time span in which a product word was listed."""
    spans = wl.timed_entries(updates, wl.PRODUCTS).select(
        "word", "rank", F.col("valid_from_ts").alias("begins"), F.col("valid_to_ts").alias("ends"))
    return written(spans, "listed-spans")


def _with_any_listed(df: DataFrame, entries: DataFrame, as_of: Column | None) -> DataFrame:
    """Add ``_any_listed``: whether the list held any word at all, now or at the time ``as_of``.

    The second is told from the gaps in which the list was empty: one before
    the first word, one for each time that it was emptied, and one at the end."""
    if as_of is None:
        return df.withColumn("_any_listed", entries.agg(F.count("*") > 0).scalar())
    spans = entries.select("word", "begins", F.coalesce("ends", F.lit("9999-12-31").cast("timestamp")).alias("to"))
    after = running_max_before(spans, ["begins", "word"], "to", "before")
    gap = F.struct(F.col("before").alias("begin"), F.col("begins").alias("end"))
    last = F.struct(F.max("to").alias("begin"), F.lit(None).cast("timestamp").alias("end"))
    gaps = after.agg(F.array_append(F.collect_list(F.when(
        F.col("before").isNull() | (F.col("before") < F.col("begins")), gap)), last)).scalar()
    return df.withColumn("_gaps", gaps).withColumn("_any_listed", ~F.exists("_gaps", lambda g: (
        g["begin"].isNull() | (g["begin"] <= as_of)) & (g["end"].isNull() | (as_of < g["end"])))).drop("_gaps")


def scan_products(products: DataFrame, entries: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Add ``desc_scan``, ``tag_scan``, ``verdict_scan`` and ``_any_listed``.

    With ``as_of`` (a timestamp column) each row sees only the words listed at
    that time; ``entries`` then has the spans in which words were listed.
    """
    texts = F.array_append(F.coalesce("tags", F.array().cast("array<string>")), F.col("description"))
    df = attach_candidates(products, texts, entries, "_words", at=as_of)
    return (_with_any_listed(df, entries, as_of)
            .withColumn("_desc_hits", find_in_text(F.col("description"), F.col("_words")))
            .withColumn("_tag_hits", find_in_tags(F.col("tags"), F.col("_words")))
            .withColumn("desc_scan", summarize(F.col("_desc_hits")))
            .withColumn("tag_scan", summarize(F.col("_tag_hits")))
            .withColumn("verdict_scan", combine(F.col("desc_scan"), F.col("tag_scan")))
            .drop("_words"))


def gate_products(scanned: DataFrame) -> DataFrame:
    """Verdict per record: accepted, rejected or error (null description
    against a non-empty list), with the accepted-product fields."""
    error = F.col("description").isNull() & F.col("_any_listed")
    rejected = F.col("verdict_scan.has_profanity")
    verdict = F.when(error, F.lit("error")).when(rejected, F.lit("rejected")).otherwise(F.lit("accepted"))
    accepted = verdict == "accepted"
    return (scanned.withColumn("verdict", verdict)
            .withColumn("reason", F.when(error, F.lit("null_description")))
            .withColumn("profanity_count", F.when(accepted, F.lit(0))
                        .when(~error, F.col("verdict_scan.profanity_count")).cast("int"))
            .withColumn("banned_words_found", F.when(accepted, F.array().cast("array<string>"))
                        .when(~error, F.col("verdict_scan.banned_words_found")))
            .withColumn("original_description", F.col("description"))
            .withColumn("filtered_description", F.when(accepted, F.col("description"))))


def accepted_records(gated: DataFrame) -> DataFrame:
    """Accepted products as they are published."""
    return gated.where("verdict = 'accepted'").select(
        "product_id", "name", "original_description", "filtered_description", "price", "category", "brand",
        "stock", "sku", "tags", "images", "specifications", "created_at", "updated_at", "index", "store_id",
        F.lit(False).alias("has_profanity"), F.lit(0).alias("profanity_count"),
        F.array().cast("array<string>").alias("banned_words_found"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("filter_timestamp"),
        "_source_file", "position", "_arrived_at")


def held_back(gated: DataFrame) -> DataFrame:
    """Rejected and faulty records, with what is wrong with them."""
    return gated.where("verdict != 'accepted'").select(
        "_source_file", "position", "product_id", "verdict", "reason", "profanity_count", "banned_words_found")


def mask_products(scanned: DataFrame) -> DataFrame:
    """Masked description and tags, and whether the record would pass."""
    desc_words = F.col("desc_scan.banned_words_found")
    tag_words = F.col("tag_scan.banned_words_found")
    masked_tags = F.when(F.col("tag_scan.has_profanity"),
                         F.transform("tags", lambda t: mask_words(t, tag_words))
                         ).otherwise(F.coalesce(F.col("tags"), F.array().cast("array<string>")))
    return (scanned
            .withColumn("filtered_description", mask_words(F.col("description"), desc_words))
            .withColumn("filtered_tags", masked_tags)
            .withColumn("would_be_accepted", ~F.col("verdict_scan.has_profanity")))


def moderation_report(masked: DataFrame) -> DataFrame:
    text_flag = F.coalesce(F.col("desc_scan.has_profanity"), F.lit(False))
    return masked.select(
        "_source_file", "position", "product_id", "name",
        text_flag.alias("text_profanity"),
        F.col("tag_scan.has_profanity").alias("tags_profanity"),
        F.col("verdict_scan.has_profanity").alias("has_profanity"),
        F.col("verdict_scan.profanity_count").alias("profanity_count"),
        F.col("verdict_scan.banned_words_found").alias("banned_words_found"),
        F.col("would_be_accepted"),
        preview(F.col("description")).alias("description_preview"),
        preview(F.col("filtered_description")).alias("filtered_description_preview"),
        "filtered_tags")


def moderation_totals(verdicts: DataFrame, active: DataFrame) -> DataFrame:
    """One row of gate totals and the size of the current list, from one
    aggregate over the union of verdicts and active words."""
    rows = (verdicts.select("verdict", F.lit(None).cast("string").alias("word"))
            .unionByName(active.select(F.lit(None).cast("string").alias("verdict"), "word")))
    return rows.agg(
        F.count_if(F.col("verdict").isNotNull()).alias("total"),
        F.count_if(F.col("verdict") == "rejected").alias("filtered"),
        F.count_if(F.col("verdict") == "accepted").alias("clean"),
        F.count_if(F.col("verdict") == "error").alias("errors"),
        F.count_if(F.col("word").isNotNull()).alias("dictionary_size"))


def word_hit_counts(scanned: DataFrame, active: DataFrame) -> DataFrame:
    """Per active word: records where it is found and total occurrences."""
    hits = scanned.select(
        F.explode(F.concat(F.coalesce(F.col("_desc_hits"), F.array().cast("array<struct<word:string,n:int>>")), F.col("_tag_hits"))).alias("h"),
        "_source_file", "position")
    per_record = (hits.groupBy(F.col("h.word").alias("word"), "_source_file", "position")
                  .agg(F.sum("h.n").alias("n")))
    per_word = per_record.groupBy("word").agg(F.count(F.lit(1)).alias("products_hit"),
                                              F.sum("n").alias("occurrences"))
    return (active.select("word").join(per_word, "word", "left")
            .select("word", F.coalesce("products_hit", F.lit(0)).cast("long").alias("products_hit"),
                    F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences")))
