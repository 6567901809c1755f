"""Which language a text is in, by its known words and, for other words, their letters.

A word that the model knows scores by its log frequency in each language.  An
unseen word backs off to its longest character n-grams that are known, from
four letters down to one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.workers import held
from souk.sources.tables import read_table

# Labelled documents of each language that a model is fitted on, about; they are picked by a hash of their text.
FITTED_DOCUMENTS = 3000

# What a model keeps for each language: its most frequent words, and n-grams of each length.
KEPT_WORDS, KEPT_GRAMS, LONGEST_GRAM = 20_000, 8_000, 4

# Numbers that a model may hold, one for each token and language; many languages keep fewer tokens each.
MODEL_SIZE = 1 << 25

UNKNOWN = "und"

# Probability from which a text's own language counts more than its label.
SURE = 0.99

# Word scores that a task remembers, and characters of a long text that it splits into words at a time.
REMEMBERED, SPAN = 120_000, 1 << 20

_WORD = re.compile(r"[^\W\d_]+")


class LanguageModel:
    """Log frequencies of words and n-grams, one row for each and one column for each language."""

    def __init__(self, languages: list[str], counts: dict[str, dict[str, list[int]]]):
        """``counts``: by kind, ``"word"`` or the length of an n-gram, the counts of each token by language."""
        self.languages = languages
        self.rows: dict[str, dict[str, int]] = {}
        tables, start = [], 0
        for kind, tokens in counts.items():
            table = np.array(list(tokens.values()), dtype=np.float64) + 0.5
            self.rows[kind] = {token: start + i for i, token in enumerate(tokens)}
            tables.append(np.log(table / table.sum(axis=0)))
            start += len(tokens)
        self.known = np.concatenate(tables) if tables else np.zeros((0, len(languages)))
        self.forget()

    def forget(self) -> None:
        self.scores = np.concatenate([self.known, np.zeros((len(self.known) + 1024, len(self.languages)))])
        self.used, self.row = len(self.known), dict(self.rows.get("word", {}))

    def back_off(self, word: str) -> np.ndarray:
        """Mean score of the longest known n-grams of an unseen word."""
        padded = f" {word} "
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            known = self.rows.get(str(n), {})
            rows = [known[g] for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) in known]
            if rows:
                return self.known[rows].mean(axis=0)
        return np.zeros(len(self.languages))

    def learn(self, word: str) -> None:
        if self.used == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[self.used] = self.back_off(word)
        self.row[word] = self.used
        self.used += 1

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` without a letter or a model."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for words in _words(text):
            if self.used - len(self.known) > REMEMBERED:
                self.forget()
            for word in set(words):
                if word not in self.row:
                    self.learn(word)
            total += self.scores[np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))].sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.minimum(total - total[best], 0)).sum())


def _words(text: str) -> Iterator[list[str]]:
    begin = 0
    while begin < len(text):
        end = begin + SPAN
        while end < len(text) and text[end].isalpha() and end < begin + 2 * SPAN:
            end += 1
        yield _WORD.findall(text[begin:end].lower())
        begin = end


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model to labelled texts; rows without text or label are left out.

    About ``FITTED_DOCUMENTS`` documents of each language take part, so a
    frequent language has no advantage.  Every label is learned; if there are so
    many that the model would exceed ``MODEL_SIZE``, each keeps fewer tokens.  No
    row at all gives an empty model."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], {})
    shares = rows.sparkSession.createDataFrame([(k, min(1.0, FITTED_DOCUMENTS / n)) for k, n in sizes.items()], "lang string, share double")
    sample = rows.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("token")) \
        .groupBy("lang", "token").agg(F.count("*").alias("n"))
    grams = [words.select("lang", F.lit(str(n)).alias("kind"), "n", F.explode(F.expr(
        f"transform(sequence(1, greatest(char_length(token) + 3 - {n}, 1)), i -> substring(concat(' ', token, ' '), i, {n}))"
    )).alias("token")) for n in range(1, LONGEST_GRAM + 1)]
    tokens = words.select("lang", F.lit("word").alias("kind"), "n", "token")
    for gram in grams:
        tokens = tokens.union(gram)
    kept_share = min(1.0, MODEL_SIZE / (len(sizes) ** 2 * (KEPT_WORDS + LONGEST_GRAM * KEPT_GRAMS)))
    first = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "token")
    kept = tokens.groupBy("lang", "kind", "token").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(first)) \
        .where(F.col("rank") <= F.when(F.col("kind") == "word", round(KEPT_WORDS * kept_share)).otherwise(round(KEPT_GRAMS * kept_share)))
    languages, counts = sorted(sizes), {}
    column = {k: i for i, k in enumerate(languages)}
    for r in kept.select("kind", "token", "lang", "n").toLocalIterator():
        counts.setdefault(r["kind"], {}).setdefault(r["token"], [0] * len(languages))[column[r["lang"]]] = r["n"]
    return LanguageModel(languages, counts)


def predicted_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of each whole text, by the text alone."""
    shared = spark.sparkContext.broadcast((model.languages, model.rows, model.known))
    key = uuid.uuid4().hex

    def load() -> LanguageModel:
        own = LanguageModel([], {})
        own.languages, own.rows, own.known = shared.value
        own.forget()
        return own

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        own = held(key, load)
        found = [own.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array(
            [f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return predict(text)


def in_a_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those in no language: null texts and texts without a letter.

    The language of every other text is predicted.  It becomes the ``lang`` of texts
    that have none, and of those whose label their words surely contradict, so all
    later stages and the result can rely on ``lang``.  Without any label there is no
    model to ask, and ``lang`` stays null."""
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = docs.withColumn("_found", predicted_language(docs.sparkSession, docs["text"], model))
    counts = F.col("lang").isNull() | (F.col("_found.score") >= SURE)
    own = F.when(counts, F.nullif(F.col("_found.lang_pred"), F.lit(UNKNOWN)))
    return found.withColumn("lang", F.coalesce(own, "lang")).drop("_found")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by their id, is held out of the fit.

    Null ids are neither held out nor learned from; repeated rows get a row each."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    model = fit_languages(docs.where(fold != 0))
    return docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
                       predicted_language(spark, docs["text"], model).alias("found")).select("doc_id", "held_out", "found.*")
