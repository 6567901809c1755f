"""From raw documents to training tokens: each stage works on all that the one before it kept.

Each stage is a function of (spark, docs, tables_dir).  Its result is written
as Parquet and read again, so a stage that fails can start from the last table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.byte_pairs import encoded_documents
from souk.llm.contamination import without_contaminated
from souk.llm.languages import in_a_language
from souk.llm.repeated_lines import still_speaking
from souk.llm.similar_documents import one_of_each_class
from souk.session import written
from souk.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in a language, with the language that it is in."""
    return in_a_language(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier line says already; what is left empty goes."""
    return still_speaking(docs)


def remove_similar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return one_of_each_class(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encoded_documents(spark, docs, ranks).select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
        (F.col("decoded") == F.encode("text", "UTF-8")).alias("exact"))


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("similar documents", remove_similar_documents),
    ("contamination", remove_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, in order, over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
