"""Which words a text holds, where words and texts have odd edges.  All texts are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from souk.operators import chat, wordlists
from souk.operators.scanning import _listed_at, attach_candidates, find_in_text

WORDS = ["ban", "c++", "ban list", "++", "naïve", "a-b", "x"]


def found(spark, text):
    entries = wordlists.dictionary_entries(
        spark.createDataFrame([(w, i) for i, w in enumerate(WORDS)], "word string, rank long"), "rank")
    rows = attach_candidates(spark.createDataFrame([(text,)], "text string"), F.array("text"), entries, "words")
    hits = rows.select(find_in_text(F.col("text"), F.col("words")).alias("hits")).first()["hits"]
    return None if hits is None else [(h["word"], h["n"]) for h in hits]


@pytest.mark.parametrize("text, expected", [
    (None, None), ("", []), ("urban bans", []), ("Ban, BAN!", [("ban", 2)]), ("ban‿x", [("ban", 1), ("x", 1)]),
    ("the ban list", [("ban list", 1), ("ban", 1)]), ("c++ is", []), ("c++x", [("c++", 1), ("++", 1), ("x", 1)]),
    ("NAÏVE a-b", [("naïve", 1), ("a-b", 1)]), ("ban_list", []),
])
def test_whole_words(spark, text, expected):
    assert found(spark, text) == expected


def test_words_inside_others_are_censored(spark):
    words = spark.createDataFrame([("ban",), ("an li",), ("++",)], "word string")
    rows = spark.createDataFrame([("urban c++",), ("Ban list",), ("urBAN list " * 2,), ("",), (None,)], "content string")
    got = chat.censor_messages(rows, chat.chat_entries(words)).select("content", "_censored.*").collect()
    assert {r["content"]: r["filtered"] for r in got} == {
        "urban c++": "ur*** c**", "Ban list": "B*****st", "urBAN list " * 2: "urB*****st " * 2, "": "", None: None}


def test_an_empty_list_finds_nothing(spark):
    words = spark.createDataFrame([], "word string")
    rows = spark.createDataFrame([("ban",)], "content string")
    assert chat.censor_messages(rows, chat.chat_entries(words)).first()["_censored"]["was_filtered"] is False


def test_a_word_listed_many_times_is_one_candidate(spark):
    """Listed in every even hour, with a new rank each time; texts come at the start, in the middle and at the end of hours."""
    spans = spark.range(200).selectExpr("'ban' as word", "id as rank", "id * 120 as begins", "if(id = 199, null, id * 120 + 60) as ends")
    rows = spark.createDataFrame([("a ban", m) for m in (-1, 0, 59, 60, 150, 185, 50_000)], "text string, minute long")
    got = attach_candidates(rows, F.array("text"), spans, "words", at=F.col("minute")).collect()
    assert {r["minute"]: [w["word"] for w in r["words"]] for r in got} == {
        -1: [], 0: ["ban"], 59: ["ban"], 60: [], 150: ["ban"], 185: [], 50_000: ["ban"]}


def test_words_in_texts_are_not_collected(spark):
    """However small their files are, the words of all texts are joined by sorting with the times at which they were listed."""
    spans = spark.createDataFrame([("ban", 0, 0, None)], "word string, rank long, begins long, ends long")
    held = spark.createDataFrame([(1, "ban", 5)], "_texts long, word string, _at long")
    listed = _listed_at(held, spans)
    plan = listed._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[word#\d+, _at#", plan) and not re.search(r"BroadcastHashJoin \[word#\d+, _at#", plan)
    assert [tuple(r) for r in listed.select("_texts", "word", "rank").collect()] == [(1, "ban", 0)]
