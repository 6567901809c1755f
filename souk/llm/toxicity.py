"""How toxic a text is, by a classifier that does not mind which group a text mentions.

A logistic regression on words and word beginnings.  Labelled sentences that
name a group are repeated with another group in its place, and the fit is
penalised for every change of score between the two, so a neutral mention of a
group does not count against a text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.workers import held
from souk.session import written
from souk.sources.tables import read_table

# Labelled documents of each class that take part in a fit, about; they are picked by a hash of their text.
FITTED_DOCUMENTS = 4000

# Features that a fit may use: those that tell the classes apart best and occur in this many documents.
FEATURES, LEAST_DOCUMENTS = 1500, 4

# Weights of the ridge penalty and of score changes between a sentence and its counterpart.
RIDGE, COUNTERPART = 1e-3, 10.0

# Sentences with a counterpart that take part in a fit; they are picked by a hash of the sentence.
COUNTERPARTS = 4000

THRESHOLD = 0.3

# Terms for groups of people; a counterpart has the next term of the same row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "atheists"), ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("gay", "straight", "lesbian", "bisexual"), ("black", "white", "asian", "latino"),
    ("immigrants", "locals"), ("disabled", "deaf", "blind"), ("old", "young"),
)
_SWAP = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}

PREFIXES = (4, 5, 6)
_WORD, _SENTENCE = re.compile(r"[^\W\d_]+"), re.compile(r"[^.!?\n]+")
SPAN, REMEMBERED = 1 << 20, 400_000


def features(word: str) -> list[str]:
    """The word and its beginnings, which an invented or inflected form shares with others."""
    return [word, *(word[:n] + "~" for n in PREFIXES if len(word) > n)]


def _words(text: str) -> Iterator[set[str]]:
    begin = 0
    while begin < len(text):
        end = begin + SPAN
        while end < len(text) and text[end].isalpha() and end < begin + 2 * SPAN:
            end += 1
        yield set(_WORD.findall(text[begin:end].lower()))
        begin = end


def counterparts(text: str) -> list[tuple[set[str], set[str]]]:
    """Word sets of the sentences that name a group, each with those of the same sentence about another group."""
    out = []
    for sentence in _SENTENCE.findall(text):
        words = set(_WORD.findall(sentence.lower()))
        if not words.isdisjoint(_SWAP):
            out.append((words, {_SWAP.get(w, w) for w in words}))
    return out


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [{f for words in _words(t.as_py()) for w in words for f in features(w)} for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([list(f) for f in found], pa.list_(pa.string()))],
                                         ["toxic", "features"])


class ToxicityModel:
    """Weights of the features that a text may have, each counted once."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.held: dict[str, tuple[str, ...]] = {}

    def score(self, text: str | None) -> float:
        """Probability that the text is labelled toxic; a text without words gets that of no evidence."""
        found: set[str] = set()
        for words in _words(text or ""):
            if len(self.held) > REMEMBERED:
                self.held.clear()
            for word in words:
                hit = self.held.get(word)
                if hit is None:
                    hit = self.held[word] = tuple(f for f in features(word) if f in self.weights)
                if hit:
                    found.update(hit)
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(map(self.weights.__getitem__, sorted(found))), -50, 50))))


def fit(rows: np.ndarray, labels: np.ndarray, changes: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of least log loss plus penalties; ``changes`` are feature differences of counterparts."""
    weights, bias = np.zeros(rows.shape[1], dtype=np.float32), 0.0
    m, v = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        error = ((1 / (1 + np.exp(-(rows @ weights + np.float32(bias)))) - labels) / len(labels)).astype(np.float32)
        slope = rows.T @ error + RIDGE * weights
        if len(changes):
            slope += COUNTERPART * changes.T @ (changes @ weights) / len(changes)
        slope = np.append(slope, error.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        weights, bias = (weights - move[:-1]).astype(np.float32), bias - move[-1]
    return weights, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to the texts of ``docs(doc_id, text)`` by the 0 or 1 of ``labels(doc_id, toxic)``.

    The fit takes about ``FITTED_DOCUMENTS`` of each class, picked by a hash of
    their id, and about ``COUNTERPARTS`` sentences of theirs that name a group.  It
    keeps the classes' true shares by its bias.  Rows without text, id or label are left out.  Without both classes every text scores alike."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    sizes = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, float(np.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5))))
    share = {k: min(1.0, FITTED_DOCUMENTS / n) for k, n in sizes.items()}
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) * F.when(
        F.col("toxic") == 1, share[1]).otherwise(share[0]))  # a few thousand rows, whatever the input
    sample = written(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id").select("text", "toxic"), "labelled")
    found = sample.mapInArrow(_vocabulary, "toxic int, features array<string>")
    counts = found.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
    drawn = {k: max(1.0, share[k] * sizes[k]) for k in sizes}
    a, b = F.col("toxic") / drawn[1], F.col("other") / drawn[0]
    difference = F.abs(a - b) / F.sqrt(a + b + 0.001)
    best = [r["feature"] for r in counts.where(F.col("toxic") + F.col("other") >= LEAST_DOCUMENTS)
            .orderBy(F.desc(difference), "feature").limit(FEATURES).collect()]
    named = sorted({f for w in _SWAP for f in features(w)} - set(best))  # so that a swap can be weighed
    column = {f: i for i, f in enumerate(best + named)}
    chosen = sample.sparkSession.sparkContext.broadcast(column)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = chosen.value

        def columns(words: set[str]) -> list[int]:
            return sorted({known[f] for w in words for f in features(w) if f in known})

        for batch in batches:
            texts = [t.as_py() for t in batch["text"]]
            pairs = [[{"before": columns(before), "after": columns(after)} for before, after in counterparts(t)] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array([columns(set().union(*_words(t))) for t in texts], pa.list_(pa.int32())),
                 pa.array(pairs, pa.list_(pa.struct([("before", pa.list_(pa.int32())), ("after", pa.list_(pa.int32()))])))],
                ["toxic", "columns", "pairs"])

    weighed = sample.mapInArrow(vectors, "toxic int, columns array<int>, pairs array<struct<before: array<int>, after: array<int>>>")
    drawn_rows = weighed.select("toxic", "columns").collect()
    matrix = np.zeros((len(drawn_rows), len(column)), dtype=np.float32)
    for i, r in enumerate(drawn_rows):
        matrix[i, r["columns"]] = 1
    pairs = weighed.select(F.explode("pairs").alias("pair")).select("pair.*").orderBy(F.xxhash64("before", "after"), "before", "after") \
        .limit(COUNTERPARTS).collect()
    changes = np.zeros((len(pairs), len(column)), dtype=np.float32)
    for change, pair in zip(changes, pairs):
        change[pair["before"]] += 1
        change[pair["after"]] -= 1
    labels = np.array([r["toxic"] for r in drawn_rows], dtype=np.float32)
    if not len(labels):
        return ToxicityModel({}, float(np.log(sizes[1] / sizes[0])))
    weights, bias = fit(matrix, labels, changes)
    bias += np.log(sizes[1] / sizes[0]) - np.log(drawn[1] / drawn[0])  # the classes' true shares
    return ToxicityModel({f: float(weights[i]) for f, i in column.items() if weights[i]}, bias)


def toxicity_score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Probability between 0 and 1 for each whole text; null counts as empty."""
    shared = spark.sparkContext.broadcast((model.weights, model.bias))
    key = uuid.uuid4().hex

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = held(key, lambda: ToxicityModel(*shared.value))
        return pa.array([own.score(t.as_py()) for t in texts], pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them, by their id, is held out of the fit.

    Null ids are neither held out nor learned from; repeated rows get a row each."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(fold != 2))
    return docs.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"),
                       toxicity_score(spark, docs["text"], model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
