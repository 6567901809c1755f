"""Compress vectors to one byte for each part, by codebooks learned from all of them.

Components become whole numbers, so that every distance and every mean is exact
and a run gives the same codes however the rows are dealt.  A vector is cut into
parts of equal length; each part is replaced by its nearest codebook entry.

The entries of a codebook lie in a tree.  Each node has split points, and knows
for each child how near and how far its entries are from each of them.  By the
triangle inequality, a part's distances to the split points rule out whole
children.  Only what is strictly farther than the best entry so far is left out,
with room for rounding, so equally near entries are all seen and the lowest wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.session import written
from souk.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4

# A component of 1.0 becomes this number.  Larger numbers than LARGEST count as it, so that squares fit 64 bits.
UNIT, LARGEST = 1024, 1 << 24

# Split points of a node, entries that a leaf holds, and the share of a distance that rounding may take.
SPLITS, LEAF, ROUNDING = 8, 12, 1e-9


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and those of ``b``, exactly."""
    largest = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if 4 * int(largest) ** 2 * a.shape[1] < 1 << 53:  # doubles hold every sum exactly, and multiply faster
        a, b = a.astype(np.float64), b.astype(np.float64)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


class EntryTree:
    """Nearest entries of one codebook."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.root = self._node(np.arange(len(entries)))

    def _node(self, members: np.ndarray) -> tuple:
        """``(points, children)``; a child is its node, and the least and greatest distance from each point."""
        if len(members) <= LEAF:
            return members, []
        apart, points = np.full(len(members), np.iinfo(np.int64).max), [0]
        while len(points) < SPLITS:  # the next point is the one farthest from all others
            apart = np.minimum(apart, squares(self.entries[members], self.entries[members[points[-1:]]])[:, 0])
            if not apart.max():
                break
            points.append(int(apart.argmax()))
        points, rest = members[np.sort(points)], np.delete(members, points)
        distances = np.sqrt(squares(self.entries[rest], self.entries[points]))
        nearest = distances.argmin(axis=1)
        return points, [(i, self._node(rest[own]), distances[own].min(axis=0), distances[own].max(axis=0))
                        for i in range(len(points)) if (own := nearest == i).any()]

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each row, the lowest of equally near ones, and its squared distance."""
        least = np.full(len(rows), np.iinfo(np.int64).max)
        index = np.full(len(rows), len(self.entries))
        if len(rows) and len(self.entries):
            self._search(rows, self.root, np.arange(len(rows)), least, index)
        return index, least

    def _search(self, rows: np.ndarray, node: tuple, asked: np.ndarray, least: np.ndarray, index: np.ndarray) -> None:
        points, children = node
        found = squares(rows[asked], self.entries[points])
        at = found.argmin(axis=1)
        best, entry = found[np.arange(len(asked)), at], points[at]
        better = (best < least[asked]) | (best == least[asked]) & (entry < index[asked])
        least[asked[better]], index[asked[better]] = best[better], entry[better]
        distances = np.sqrt(found)
        for own in (True, False):  # the child of the nearest point first, as it leaves less to look for in the others
            for i, child, low, high in children:
                some = np.flatnonzero((at == i) == own)
                reach = np.sqrt(least[asked[some]])[:, None]
                away = distances[some]
                room = (away + reach) * ROUNDING
                some = some[((away - reach <= high + room) & (away + reach >= low - room)).all(axis=1)]
                if len(some):
                    self._search(rows, child, asked[some], least, index)


def whole_numbers(vector: Column) -> Column:
    """The vector in units of 1/1024, rounded down; null if it is null or has a null or non-finite component."""
    scaled = F.transform(vector, lambda x: F.floor(F.least(F.greatest(
        x.cast("double") * UNIT, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))).cast("int"))
    return F.when(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), scaled)


def _parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """The vectors as ``parts`` arrays of rows; short ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    filled = np.zeros((len(vectors), parts * width), np.int64)
    filled[np.arange(parts * width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return filled.reshape(len(vectors), parts, width).swapaxes(0, 1)


def fitted_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of all rows of ``vectors(vec_id, numbers)``, as an array by part, entry and position.

    They begin with the rows of the smallest ids (null ids last, equal ids by
    their numbers).  In each round every task adds up the parts that fall to
    each entry, Spark adds these sums, and the mean, rounded down, replaces the
    entry.  What reaches the driver has the size of the codebooks."""
    longest = vectors.agg(F.max(F.size("numbers"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "numbers").select("numbers").limit(entries).collect()
    books = _parts(pa.array([row["numbers"] for row in first], pa.list_(pa.int32())), parts, width).copy()
    if not len(first):
        return books
    for _ in range(rounds):
        def added(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            trees = [EntryTree(book) for book in books]
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for part, rows in enumerate(_parts(batch["numbers"], parts, width)):
                    index, _ = trees[part].nearest(rows)
                    np.add.at(sums[part], index, rows)
                    counts[part] += np.bincount(index, minlength=len(counts[part]))
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                                              pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                                             ["part", "entry", "rows", "sums"])

        total = vectors.select("numbers").mapInArrow(added, "part long, entry long, rows long, sums array<long>") \
            .groupBy("part", "entry").agg(F.sum("rows").alias("rows"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)])
        books = books.copy()
        for part, entry, rows, *sums in total.collect():
            books[part, entry] = np.array(sums) // rows
    return books


def coded_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, a byte for each part, and ``error``, the squared distance, in place of ``numbers``."""
    parts, _, width = books.shape
    kept = [name for name in vectors.columns if name != "numbers"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        for batch in batches:
            found = [tree.nearest(rows) for tree, rows in zip(trees, _parts(batch["numbers"], parts, width))]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.array(np.sum([least for _, least in found], axis=0))], [*kept, "code", "error"])

    types = [f"`{field.name}` {field.dataType.simpleString()}" for field in vectors.select(*kept).schema]
    return vectors.mapInArrow(code, ", ".join([*types, "code binary, error long"]))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every vector of ``embeddings``, and the error of all vectors of its label.

    Rows without a vector, or with a null or non-finite component, are left out.
    Repeated rows get a row each and count each.  Null labels belong together."""
    vectors = written(read_table(spark, tables_dir, "embeddings").select("vec_id", "label", whole_numbers(F.col("embedding")).alias("numbers"))
                      .where("numbers is not null"), "whole-numbers")
    books = fitted_codebooks(vectors)
    coded = written(coded_vectors(vectors, books), "vector-codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
