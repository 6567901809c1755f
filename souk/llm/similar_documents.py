"""Which documents are near copies of each other: a Jaccard join on word shingles.

The join keeps a token-group matrix.  Similar documents are put into groups;
a group is cut into blocks, each of which knows the union of its members'
shingles.  A document is looked up only in groups that share one of its
min-hash keys, its overlap with a block's union bounds its overlap with every
member, and only blocks that pass this bound are opened and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.components import connected_components
from souk.llm.hashing import mix, shingle_sets
from souk.llm.workers import BATCH_ROWS, batches_of, small_batches
from souk.session import written
from souk.sources.tables import read_table

# Two sets of similarity s share one of KEYS keys of ROWS min-hashes each but for a
# chance of (1 - s**ROWS)**KEYS: under 1e-11 at 0.8, and no threshold below that is allowed.
KEYS, ROWS, LEAST_SIMILARITY = 36, 3, 80

# A block holds about so many documents and shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 192, 1 << 17

# Pairs of blocks that Spark hands to Python at a time; each may hold two megabytes.
BLOCK_PAIRS = 8

_FACTORS = np.random.default_rng(7).integers(1, 2**63, KEYS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _binary(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([p.tobytes() for p in parts], pa.binary())


def _node(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One 64-bit value for each set; equal sets have equal values."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)])
    return mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets, at = shingle_sets(batch["text"], words)
            size = np.diff(at)
            full = np.flatnonzero(size)
            keys = np.zeros((len(full), KEYS), dtype=np.uint64)
            for k, factor in enumerate(_FACTORS if len(full) else []):
                keys[:, k // ROWS] = mix(keys[:, k // ROWS] + np.minimum.reduceat(sets * factor, at[full]))
            keys = mix(keys + np.arange(KEYS, dtype=np.uint64)).view(np.int64)
            lists = np.concatenate([[0], np.cumsum((size > 0) * KEYS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["doc_key"], pa.array(size),
                 pa.array(_node(sets, at), mask=size == 0), pa.ListArray.from_arrays(lists, keys.ravel())],
                ["doc_id", "doc_key", "n_shingles", "node", "keys"])
    return run


def _shingles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # rows that repeat an id and text arrive together
        for batch in small_batches(batches):
            sets, at = shingle_sets(batch["text"], words)
            nodes = _node(sets, at).tolist()
            rows = [i for i, (a, b) in enumerate(zip(nodes, batch["node"].to_pylist()))
                    if a == b and not (a in seen or seen.add(a))]
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(rows), batch["copies"].take(rows), batch["blocks"].take(rows),
                 batch["lookups"].take(rows), _binary([sets[at[i]:at[i + 1]] for i in rows])],
                ["node", "copies", "blocks", "lookups", "shingles"])
    return run


def _unpack(block: pa.Scalar) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    rows = {x["node"]: x for x in block.as_py()}
    return (np.array(list(rows), dtype=np.int64), np.array([x["copies"] for x in rows.values()], dtype=np.int64),
            [np.frombuffer(x["shingles"], np.uint64) for x in rows.values()])


def linked(queries: list[np.ndarray], members: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the queries' and members' shingle sets are similar enough, as a matrix of booleans.

    The members' union bounds every overlap, so queries that share too little
    with it are never compared with a member."""
    out = np.zeros((len(queries), len(members)), dtype=bool)
    union = np.unique(np.concatenate(members))
    found = [np.searchsorted(union, q) for q in queries]
    found = [p[union[np.minimum(p, len(union) - 1)] == q] for p, q in zip(found, queries)]
    opened = np.array([i for i, (p, q) in enumerate(zip(found, queries)) if 100 * len(p) >= percent * len(q)], dtype=int)
    if not len(opened):
        return out
    used, column = np.unique(np.concatenate([found[i] for i in opened]), return_inverse=True)
    ends = np.cumsum([len(found[i]) for i in opened])
    asked = np.split(column, ends[:-1])
    held = []
    for m in members:
        p = np.searchsorted(union, m)
        q = np.searchsorted(used, p)
        held.append(q[used[np.minimum(q, len(used) - 1)] == p])
    shared = np.zeros((len(opened), len(members)), dtype=np.float32)
    width = 1 << 14
    for begin in range(0, len(used), width):
        left, right = (np.zeros((len(rows), width), dtype=np.float32) for rows in (asked, held))
        for matrix, rows in ((left, asked), (right, held)):
            for i, r in enumerate(rows):
                matrix[i, r[np.searchsorted(r, begin):np.searchsorted(r, begin + width)] - begin] = 1
        shared += left @ right.T
    sizes = np.array([len(queries[i]) for i in opened])[:, None] + np.array([len(m) for m in members])
    out[opened] = 100 * shared >= percent * (sizes - shared)
    return out


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asking, holding in zip(batch["queries"], batch["members"]):
                a, _, queries = _unpack(asking)
                b, copies, members = _unpack(holding)
                hit = linked(queries, members, percent) & (a[:, None] != b)
                # Every row and column that links hands itself to the least row of its class within the block.
                rows, columns = np.flatnonzero(hit.any(axis=1)), np.flatnonzero(hit.any(axis=0))
                within, none = hit[np.ix_(rows, columns)], len(rows)
                of_row, before = np.arange(len(rows)), None
                while len(rows) and (before is None or (of_row != before).any()):
                    before = of_row
                    of_column = np.where(within, of_row[:, None], none).min(axis=0)
                    of_row = np.where(within, of_column, none).min(axis=1)
                if not len(rows):
                    continue
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([a[rows], b[columns]])), pa.array(a[rows][np.concatenate([of_row, of_column])]),
                     pa.array(np.concatenate([hit[rows] @ copies, np.zeros(len(columns), dtype=np.int64)]))],
                    ["a", "b", "n_links"])
    return run


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      words: int = 5, percent: int = 80) -> DataFrame:
    """Class and number of links of every document, linked where their shingle sets are alike.

    A document's set holds its distinct runs of ``words`` words (A-Z in lower
    case, split at ASCII white space), or its whole word sequence if shorter.
    Two documents link when ``100 * |a & b| >= percent * |a | b|``; classes
    are what links connect.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (least id of the class), ``n_links``,
    ``class_key``, equal within a class and nowhere else, and ``doc_key``, a hash of id and text.

    Null, empty and blank texts have no shingles and link with nothing.  Equal
    sets link and are compared as one.  Repeated ids are documents of their
    own; null ids never name a class unless all its ids are null.  An empty
    table gives an empty table; other columns are ignored."""
    if percent < LEAST_SIMILARITY:
        raise ValueError(f"the keys are made for a similarity of {LEAST_SIMILARITY} percent or more")
    doc_id, text = docs[id_column].cast("long"), docs[text_column]
    rows = docs.select(doc_id.alias("doc_id"), F.xxhash64(doc_id, text).alias("doc_key"), text.alias("text"))
    with batches_of(docs.sparkSession, BATCH_ROWS):
        sketches = written(rows.mapInArrow(
            _sketches(words), "doc_id long, doc_key long, n_shingles long, node long, keys array<long>"), "sketches")
    nodes = sketches.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("doc_key").alias("doc_key"), F.count("*").alias("copies"),
        F.max("n_shingles").alias("n_shingles"))

    # Groups: a node joins the least node that shares a key with it, and then the least that those have joined.
    keyed = sketches.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("home"), F.max("node").alias("last")).where("home < last")
    near = written(keyed.join(shared.select("key", "home"), "key").distinct(), "near")
    homes = near.groupBy("node").agg(F.min("home").alias("home"))
    wider = near.select("node", "key").join(homes, "node").groupBy("key").agg(F.min("home").alias("home"))
    homes = written(near.select("node", "key").join(wider, "key").groupBy("node").agg(F.min("home").alias("home")), "homes")

    # The matrix has a column for each key and a row for each group; a node is looked up in the groups of its keys.
    matrix = near.select("node", "key").join(homes, "node").select("key", "home").distinct()
    lookups = near.select("node", "key").join(matrix, "key").select("node", "home").distinct()
    sized = lambda of: of.join(nodes.select("node", "n_shingles"), "node").groupBy("home").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    cell = F.struct("home", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
    member = homes.join(sized(homes), "home").select("node", cell.alias("blocks"))
    asked = lookups.join(sized(lookups), "home").groupBy("node").agg(F.collect_list(cell).alias("lookups"))
    wanted = nodes.select("node", "doc_key", "copies").join(member, "node").join(asked, "node")

    with batches_of(docs.sparkSession, BATCH_ROWS):
        sets = written(rows.select("doc_key", "text").join(wanted, "doc_key").select(
            "node", "copies", "blocks", "lookups", "text").mapInArrow(
            _shingles(words), "node long, copies long, blocks struct<home: long, block: long>, "
            "lookups array<struct<home: long, block: long>>, shingles binary"), "shingles")
    packed = F.collect_list(F.struct("node", "copies", "shingles"))
    members = sets.groupBy("blocks.home", "blocks.block").agg(packed.alias("members"))
    queries = sets.withColumn("at", F.explode("lookups")).groupBy("at.home", "at.block").agg(packed.alias("queries"))
    with batches_of(docs.sparkSession, BLOCK_PAIRS):
        links = written(queries.select("home", "queries").join(members.select("home", "members"), "home")
                        .select("queries", "members").mapInArrow(_compare(percent), "a long, b long, n_links long"), "links")

    classes = connected_components(links).join(nodes.select("node", "first_id"), "node")
    ids = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked_nodes = classes.join(ids, "root").select("node", "root", "component_id").join(
        links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links")), "node")
    known = nodes.join(linked_nodes, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), F.coalesce("component_id", "first_id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).where("n_links > 0")
    return sketches.select("doc_id", "doc_key", "n_shingles", "node").join(known, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "node", "doc_key").alias("class_key"), "doc_key")


def one_of_each_class(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs(doc_id, text, ...)`` with only the first document, by id, of each class of similar ones."""
    classes = similar_documents(docs, words=words, percent=percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")).alias("first")
    kept = classes.groupBy("class_key").agg(first).select(F.col("first.doc_key").alias("__key"))
    return docs.withColumn("__key", F.xxhash64(F.col("doc_id").cast("long"), "text")).join(
        kept, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count, class and links of every document in ``documents``."""
    return similar_documents(read_table(spark, tables_dir, "documents")).drop("class_key", "doc_key")
