"""How many tokens each document has under a public tokenizer."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.pieces import pieces
from souk.llm.workers import held
from souk.sources.tables import read_table

# Bytes of text that go to the tokenizer in one call, and lengths that a task remembers.
BATCH_BYTES, REMEMBERED = 1 << 18, 600_000

TOKEN_LIMIT = 512


class PieceLengths(dict):
    """Token counts of text parts; what is missing is encoded in batches of about equal bytes."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, parts: list[str]) -> None:
        batch, size = [], 0
        for part in parts:
            batch.append(part)
            size += len(part) + 16
            if size >= BATCH_BYTES:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast([" " + part for part in batch], add_special_tokens=False)
        self.update(zip(batch, map(len, encoded)))

    def count(self, text: str) -> int:
        total, begins = 0, True
        for parts in pieces(text):
            if begins:  # nothing stands before the first part, not even a space
                total += len(self.tokenizer.encode(parts[0], add_special_tokens=False))
                parts, begins = parts[1:], False
            if new := [part for part in set(parts) if part not in self]:
                if len(self) > REMEMBERED:
                    self.clear()
                    new = list(set(parts))
                self.learn(new)
            total += sum(map(self.__getitem__, parts))
        return total


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each whole text by the tokenizer file, without begin, end or added tokens.

    Null and empty texts have 0.  The file is read once, on the driver, and sent along."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    key = uuid.uuid4().hex

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        lengths = held(key, lambda: PieceLengths(vocabulary.value))
        return pa.array([lengths.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens.

    Repeated rows are counted each; other columns are ignored."""
    docs = read_table(spark, tables_dir, "documents")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_count(spark, docs["text"], path).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)
