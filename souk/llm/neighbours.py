"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Each tree halves the space again and again by random directions.  A query goes
down all trees at once: one queue over the whole forest always opens the branch
that the query is nearest to, whichever tree it is in.  All vectors in the
leaves that it reaches first are then ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.session import written
from souk.sources.tables import read_table

# Trees, vectors in a leaf (about), and leaves that a query looks into: more leaves find more of the nearest.
TREES, LEAF, LEAVES = 8, 700, 72

# Vectors that the trees are fitted on, about, and their greatest depth.  Larger tables get larger leaves, not more of
# them: a query then always looks into the same share of the forest, without which it would lose most of its neighbours.
FITTED_VECTORS, DEEPEST = 20_000, 6

# Queries and vectors of a leaf that are compared together; what a leaf has beyond that gets blocks of its own.
ASKED_BLOCK, HELD_BLOCK = 1 << 10, 1 << 14

# Inner products that are held at a time.
SCORES = 1 << 21


class Forest:
    """Directions and thresholds of complete binary trees: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, sample: np.ndarray, depth: int, longest: float, trees: int = TREES):
        self.depth, self.longest, inner = depth, longest, (1 << depth) - 1
        points, random = self.lifted(sample), np.random.default_rng(11)
        self.directions = np.zeros((trees, inner, points.shape[1]), dtype=np.float32)
        self.thresholds = np.zeros((trees, inner), dtype=np.float32)
        for tree in range(trees):
            held = {0: np.arange(len(points))}
            for node in range(inner):
                own = held.pop(node)
                if len(own) > 1:
                    a, b = points[random.choice(own, 2, replace=False)]
                    direction = a - b
                else:
                    direction = random.normal(size=points.shape[1])
                direction = direction / max(float(np.linalg.norm(direction)), 1e-12)
                shadow = points[own] @ direction
                threshold = float(np.median(shadow)) if len(own) else 0.0
                self.directions[tree, node], self.thresholds[tree, node] = direction, threshold
                held[2 * node + 1], held[2 * node + 2] = own[shadow <= threshold], own[shadow > threshold]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors of equal length: one more component makes near what has a large inner product."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, rest]).astype(np.float32)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        points, out = self.lifted(vectors), []
        for directions, thresholds in zip(self.directions, self.thresholds):
            node = np.zeros(len(points), dtype=np.int64)
            for _ in range(self.depth):
                shadow = np.einsum("ij,ij->i", points, directions[node])
                node = 2 * node + 1 + (shadow > thresholds[node])
            out.append(node)
        return np.stack(out, axis=1)

    def search(self, query: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """Tree and leaf of the nearest leaves of the whole forest, nearest first."""
        unit = np.append(query / np.linalg.norm(query), 0).astype(np.float32)
        margins = (self.directions @ unit - self.thresholds).tolist()
        inner, found = self.thresholds.shape[1], []
        queue = [(-np.inf, tree, 0) for tree in range(len(margins))]
        while queue and len(found) < leaves:
            far, tree, node = heapq.heappop(queue)
            if node >= inner:
                found.append((tree, node))
                continue
            margin = margins[tree][node]
            heapq.heappush(queue, (max(far, -margin), tree, 2 * node + 2))
            heapq.heappush(queue, (max(far, margin), tree, 2 * node + 1))
        return found


def _matrix(vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(vectors), -1)


def _best(k: int):
    """The ``k`` nearest members of a block for each of its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asking, holding in zip(batch["queries"], batch["members"]):
                asked, held = asking.values, holding.values
                queries, members = _matrix(asked.field("vector")), _matrix(held.field("vector"))
                step = max(1, SCORES // len(members))
                near = np.concatenate([np.argpartition(-(queries[i:i + step] @ members.T), min(k, len(members)) - 1, axis=1)[:, :k]
                                       for i in range(0, len(queries), step)])
                rows = np.repeat(np.arange(len(queries)), near.shape[1])
                near = near.ravel()
                exact = (queries[rows] * members[near]).sum(axis=1)  # the same sum, whatever the block's shape
                yield pa.RecordBatch.from_arrays(
                    [asked.field("key").take(pa.array(rows)), held.field("key").take(pa.array(near)), pa.array(exact)],
                    ["query", "member", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, leaves: int = LEAVES) -> DataFrame:
    """The ``k`` rows of ``vectors(vec_id, embedding)`` nearest to each row of ``queries``, which has the same columns.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id.  A query is never
    its own neighbour.  Left out on both sides: vectors without an id, null or
    zero, with null or non-finite components, or of another length than most.
    Repeated rows count once.  Equal vectors are searched and ranked as one, so
    a vector that very many rows share costs no more than one of its own."""
    spark = vectors.sparkSession
    usable = ("vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0) and "
              "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    clean = lambda rows: rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(usable)
    usual = clean(vectors).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], empty)
    rows = clean(vectors).where(F.size("embedding") == usual["size"]).distinct()

    # Of rows with equal vectors, only the first k + 1 can be among a query's k nearest others.
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    members = written(rows.withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1).groupBy("embedding").agg(
        F.collect_list("vec_id").alias("ids")).withColumn("key", F.array_min("ids")), "vectors")
    asked = written(clean(queries).where(F.size("embedding") == usual["size"]).distinct(), "queries")
    points = asked.groupBy("embedding").agg(F.min("vec_id").alias("key"))

    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    size = members.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    share = min(1.0, FITTED_VECTORS / size["n"])
    sample = members.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30)).select("embedding").toArrow()
    depth = min(DEEPEST, max(0, round(np.log2(size["n"] / LEAF))))
    sample = _matrix(sample["embedding"].combine_chunks()) if len(sample) else np.zeros((0, usual["size"]))
    forest = spark.sparkContext.broadcast(Forest(sample, depth, size["longest"]))

    @F.arrow_udf("array<struct<tree: int, leaf: long>>")
    def leaves_of(embedding: pa.Array) -> pa.Array:
        return _cells([list(enumerate(row)) for row in forest.value.leaves(_matrix(embedding)).tolist()])

    @F.arrow_udf("array<struct<tree: int, leaf: long>>")
    def leaves_for(embedding: pa.Array) -> pa.Array:
        return _cells([forest.value.search(row, leaves) for row in _matrix(embedding)])

    def packed(table: DataFrame, cells: object, name: str, size: int) -> DataFrame:
        """Rows of each leaf in blocks of bounded size."""
        placed = written(table.select("key", F.col("embedding").alias("vector"), F.explode(cells).alias("cell")), name)
        blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / size).alias("blocks"))
        return placed.join(blocks, "cell").groupBy("cell", F.pmod(F.xxhash64("key"), F.col("blocks")).alias("block")).agg(
            F.collect_list(F.struct("key", "vector")).alias(name)).select("cell", name)

    found = packed(points, leaves_for(points["embedding"]), "queries", ASKED_BLOCK).join(
        packed(members, leaves_of(members["embedding"]), "members", HELD_BLOCK), "cell").select("queries", "members").mapInArrow(
        _best(k + 1), "query long, member long, score double")
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "member")
    best = found.groupBy("query", "member").agg(F.max("score").alias("score")).withColumn(
        "n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    by_id = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    listed = best.join(members.select(F.col("key").alias("member"), "ids"), "member").select(
        "query", "score", F.explode("ids").alias("vec_id")).withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)

    same = points.select("embedding", F.col("key").alias("query"))
    ranked = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return asked.withColumnRenamed("vec_id", "query_id").join(same, "embedding").select("query_id", "query").join(
        listed.select("query", "vec_id", "score"), "query").where("vec_id <> query_id").withColumn(
        "rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _cells(rows: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"tree": t, "leaf": leaf} for t, leaf in row] for row in rows],
                    pa.list_(pa.struct([("tree", pa.int32()), ("leaf", pa.int64())])))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth of them, by id."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.pmod("vec_id", F.lit(20)) == 0))
