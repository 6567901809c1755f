"""Byte-level BPE: texts to token ids by a table of merge ranks, and ids back to bytes.

A part of the text is merged over its byte positions.  A segment tree holds,
for every position where a token begins, the rank of the pair that this token
forms with the next one; its root is the leftmost pair of least rank.  A merge
changes at most three positions, each in a logarithmic number of steps, so a
part of a million letters takes no quadratic time.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.pieces import pieces
from souk.llm.workers import Remembered, held
from souk.sources.tables import read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes that a task remembers encoded parts in, and as many for the matches within them.
REMEMBERED_BYTES = 1 << 25

# Children of a node of the segment tree: the parts of most words fit under one root.
FAN = 16

# A pair's value orders by rank, then by position, which has so many bits; a pair without a rank comes after all others.
POSITION_BITS = 40
_POSITION, _NONE = (1 << POSITION_BITS) - 1, 1 << 62


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Rank of every token of a rank file: base64 of its bytes, a space and the rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


def merge(part: bytes, values: dict[bytes, int]) -> list[int]:
    """Token ids of one part: merge the leftmost pair of least rank until no pair has one.

    ``values`` holds every token's rank, moved up by ``POSITION_BITS``."""
    if part in values:
        return [values[part] >> POSITION_BITS]
    n, get = len(part), values.get
    low = [get(part[i:i + 2], _NONE) + i for i in range(n - 1)]
    # Each level has the least of FAN values of the level below.
    upper, root = [], low
    while len(root) > FAN:
        root = [min(root[i:i + FAN]) for i in range(0, len(root), FAN)]
        upper.append(root)
    after, before = list(range(1, n + 2)), list(range(-1, n + 1))
    while (least := min(root)) < _NONE:
        left = least & _POSITION
        gone = after[left]
        end = after[left] = after[gone]
        before[end] = left
        if end < n:
            low[left] = get(part[left:after[end]], _NONE) + left
            low[gone] = _NONE
        else:
            low[left] = _NONE
            if gone < n - 1:
                low[gone] = _NONE
        first = before[left]
        if left:
            low[first] = get(part[first:end], _NONE) + first
        if upper:
            for i in (left, min(gone, n - 2), max(first, 0)):
                below = low
                for level in upper:
                    i //= FAN
                    level[i] = min(below[i * FAN:i * FAN + FAN])
                    below = level
    ids, at = [], 0
    while at < n:
        ids.append(values[part[at:after[at]]] >> POSITION_BITS)
        at = after[at]
    return ids


class Encoder(Remembered):
    """Token ids of text parts as 32-bit numbers, remembered without the space before the part."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__(lambda part: self.ids(" " + part), REMEMBERED_BYTES)
        self.split = regex.compile(pattern)
        token_of = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array([token_of.get(i) for i in range(max(token_of, default=-1) + 1)], pa.large_binary())
        values = {token: rank << POSITION_BITS for token, rank in ranks.items()}
        self.merged = Remembered(lambda match: array("i", merge(match.encode(), values)).tobytes(), REMEMBERED_BYTES)

    def ids(self, part: str) -> bytes:
        return b"".join(map(self.merged.__getitem__, self.split.findall(part)))

    def encode(self, text: str) -> np.ndarray:
        out, begins = [], True
        for parts in pieces(text):
            if begins:
                out.append(self.ids(parts[0]))
                parts, begins = parts[1:], False
            out.append(b"".join(map(self.__getitem__, parts)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        found = self.tokens.take(pa.array(ids))
        if found.null_count:
            raise ValueError("an id stands for no token")
        return found.buffers()[2].to_pybytes() if len(ids) else b""  # the tokens lie there end to end


def _encoder(spark: SparkSession, rank_file: str) -> Callable[[], Encoder]:
    """The encoder of this worker; the file is read once, on the driver, and sent along."""
    with open(rank_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    return lambda: held(rank_file, lambda: Encoder(read_ranks(ranks.value)))


def _lists(ids: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate([*ids, np.empty(0, np.int32)]))


def encode(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """Token ids of each whole text as an array; null and empty texts have none."""
    encoder = _encoder(spark, rank_file)

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return _lists([encoder().encode(t.as_py() or "") for t in texts])

    return run(text)


def decode(spark: SparkSession, ids: Column, rank_file: str) -> Column:
    """The bytes that each array of token ids stands for; null for a null array."""
    encoder = _encoder(spark, rank_file)

    @F.arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        return pa.array([encoder().decode(x.values.to_numpy()) if x.is_valid else None for x in lists], pa.binary())

    return run(ids)


def encoded_documents(spark: SparkSession, docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` of its ``text`` and ``decoded``, the bytes that these ids give back.

    Both come from one pass, so that the ids need not travel twice.  Null texts
    count as empty; repeated rows get a row each."""
    encoder = _encoder(spark, rank_file)

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        ids = [encoder().encode(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([_lists(ids), pa.array(map(encoder().decode, ids), pa.binary())], ["token_ids", "decoded"])

    return docs.withColumn("__both", both(docs["text"])).withColumns(
        {"token_ids": F.col("__both.token_ids"), "decoded": F.col("__both.decoded")}).drop("__both")


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encoded_documents(spark, docs, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
