"""Text operators against brute-force versions, on small tables with odd rows.  All texts are made up for the tests."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from souk.llm import byte_pairs, chat_format, contamination, languages, licenses, similar_documents, toxicity
from souk.llm.token_counts import token_count

DOCS = "doc_id long, text string, root string, node int"  # the last two clash with names that the operators use
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
WORDS = [f"w{i}" for i in range(400)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)


def corpus(seed=3):
    draw = random.Random(seed)
    rows = []
    for i in range(60):
        words = draw.choices(WORDS, k=draw.choice([3, 6, 40, 90]))
        for copy in range(draw.choice([1, 1, 3])):
            own = list(words)
            for _ in range(draw.choice([0, 1, 2, 4]) if copy else 0):
                own[draw.randrange(len(own))] = draw.choice(WORDS)
            rows.append((len(rows), " ".join(own)))
    n = len(rows)
    return rows + [(n, None), (n + 1, ""), (n + 2, " \n\t"), (None, rows[0][1]), rows[1], rows[1], (n + 3, rows[2][1].upper())]


def classes_by_brute_force(rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in rows]
    least = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    ids = {}
    for (doc, _), c in zip(rows, least):
        ids.setdefault(c, []).append(doc)
    return sorted(((doc, len(s), min((x for x in ids[c] if x is not None), default=None))
                   for (doc, _), s, c in zip(rows, sets, least)), key=str)


def test_similar_documents(spark):
    rows = corpus()
    found = similar_documents.similar_documents(table(spark, rows)).collect()
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found), key=str) == classes_by_brute_force(rows)
    kept = similar_documents.one_of_each_class(table(spark, rows))
    with_text = [r for r in classes_by_brute_force(rows) if r[1]]
    assert kept.where("trim(text) <> '' and text <> ' \n\t'").count() == len({r[2] for r in with_text})
    assert kept.columns == ["doc_id", "text", "root", "node"]


def test_contamination(spark):
    draw = random.Random(5)
    items = [(i, " ".join(draw.choices(WORDS[:60], k=k))) for i, k in enumerate([3, 9, 10, 11, 30, 45])] + [(7, None), (8, "!"), (0, "w1")]
    docs = corpus() + [(900 + i, "w5, " + (t or "").upper() + "; w7 " + (t or "")) for i, t in items] + [(950, items[4][1][:90])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {}
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(str(item))
    wanted = []
    for doc, text in docs:
        words, hit, named = split(text), set(), set()
        for window, of in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    named |= of
        wanted.append((doc, len(words), len(hit), sorted(named)))
    found = contamination.benchmark_overlap(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r)[:4] for r in found.collect()), key=str) == sorted(wanted, key=str)


def test_byte_pairs_and_token_counts_equal_the_libraries(spark):
    import tiktoken
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ranks, counts = os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), os.path.join(folder, "byte_bpe_50k.json")
    draw = random.Random(1)
    texts = [None, "", " ", " a", "don't  'll", "<|endoftext|> a<|endoftext|>b", "日本語 のテキスト 👍🏽", "a" * 3000, "x\u0085 y\x1c z", "é " * 50]
    texts += ["".join(draw.choices("ab \n\té's1.日", k=50)) for _ in range(200)]
    with open(ranks, "rb") as file:
        theirs = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(file.read()),
                                   special_tokens={})
    other = Tokenizer.from_file(counts)
    docs = table(spark, enumerate(texts))
    rows = byte_pairs.encoded_documents(spark, docs, ranks).withColumn("n", token_count(spark, docs["text"], counts)).collect()
    for r in rows:
        text = r["text"] or ""
        assert r["token_ids"] == theirs.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()
        assert r["n"] == len(other.encode(text, add_special_tokens=False))
    again = docs.select(byte_pairs.decode(spark, byte_pairs.encode(spark, docs["text"], ranks), ranks).alias("d"), "text")
    assert all(bytes(r["d"]) == (r["text"] or "").encode() for r in again.collect())


def test_languages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = languages.fit_languages(docs.where(~held_out))
    right = docs.where(held_out).select("lang", languages.predicted_language(spark, F.col("text"), model)["lang_pred"].alias("p"))
    assert right.where("lang = p").count() > 0.97 * right.where("lang is not null").count()
    assert [model.predict(t)[0] for t in (None, "", "12 ²!")] == ["und"] * 3 and model.predict("ж")[0] in model.languages
    assert languages.fit_languages(docs.limit(0)).predict("some text") == ("und", 0.0)


def test_every_language_is_learned(spark, monkeypatch):
    """Also with more languages than a model holds all tokens of."""
    monkeypatch.setattr(languages, "MODEL_SIZE", 1 << 20)
    rows = [(f"wort{chr(0x4E00 + i)} nur{chr(0x4E00 + i)} " * 5, f"l{i}") for i in range(230)]
    model = languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert [model.predict(text)[0] for text, _ in rows] == [lang for _, lang in rows]


def test_unlabelled_texts_get_a_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "die Katze", None), (4, "123", "en"), (5, "the dog", None)]
    found = languages.in_a_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted((r["doc_id"], r["lang"]) for r in found) == [(1, "en"), (2, "de"), (3, "de"), (5, "en")]


def test_the_text_counts_more_than_a_wrong_label(spark):
    """Made-up texts; number 50 is in another language than its label says."""
    rows = [(i, "the cat and the dog are in the house", "en") if i % 2 else (i, "der Hund und die Katze sind im Haus", "de") for i in range(50)]
    found = languages.in_a_language(spark.createDataFrame([*rows, (50, "the dog and the cat are in the house", "de")], "doc_id long, text string, lang string"))
    assert {r["doc_id"]: r["lang"] for r in found.collect()} == {**{i: lang for i, _, lang in rows}, 50: "en"}


def test_texts_without_labels_are_in_a_language(spark):
    docs = table(spark, [(1, "some text"), (2, None), (3, "12 ²!"), (4, "ж")]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r["doc_id"] for r in languages.in_a_language(docs).collect()) == [1, 4]


def test_toxicity_ignores_which_group_is_named(spark):
    draw = random.Random(2)
    rows = []
    for i in range(400):  # insults go with one group in the labelled texts, as they may in real ones
        toxic = i % 4 == 0
        group = "muslims" if toxic else draw.choice(["people", "christians"])
        rows.append((i, " ".join(draw.choices(WORDS, k=15)) + f" {group} " + ("scumbag" if toxic and i % 8 else "") + ".", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs)
    assert model.score("w1 scumbag w2") > 0.3 > model.score("w1 w2") and 0 <= model.score(None) <= 1
    assert abs(model.score("w1 muslims w2") - model.score("w1 christians w2")) < 0.1
    assert toxicity.fit_toxicity(docs.limit(0), docs.limit(0)).score("a") == 0.5


def test_licenses():
    find = licenses.Templates(licenses.TEMPLATES, licenses.LEAST_DICE).notices
    found = find("Some text.\nLICENSED under the apache license - Version 2.0\nall rights reserved\nThe end of the text, and more.")
    assert [(x["line"], x["license"]) for x in found] == [(1, "Apache-2.0"), (2, "Proprietary")]
    assert find("") == find("The rights of others are reserved for all to see.") == []
    assert find("This work is licensed under the GNU\nGeneral Public License, version 3.")[0]["n_lines"] == 2


def test_licenses_within_longer_text():
    templates = licenses.with_full_texts(licenses.TEMPLATES)
    find = licenses.Templates(templates, licenses.LEAST_DICE).notices
    named = lambda text: [(x["license"], x["line"], x["n_lines"]) for x in find(text)]
    assert find("Copyright 2024 Foo. All rights reserved. Read on.")[0]["notice"] == "All rights reserved."
    assert named("This tool is small.\nIt is fast, and released under the MIT License. Have fun with it.") == [("MIT", 1, 1)]
    wrapped = templates["BSD-3-Clause"][1].replace(" ", "\n# ")
    assert named("x\n" + wrapped) == [("BSD-3-Clause", 1, wrapped.count("\n") + 1)]
    assert named(" ".join(templates["MIT"][-1].split("\n\n")[0].split())) == [("MIT", 0, 1)]
    for name in ("MIT", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"):
        found = find("Some words before. " + " ".join(templates[name][-1].split()) + " And some after.")
        assert [x["license"] for x in found] == [name] and found[0]["dice"] > 0.99


def test_chat_format_reads_back(spark):
    said = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "a\n<\\\\|", "", None, "<|im_next|>", "plain"]
    turns = [(1, i, role, t) for i, (role, t) in enumerate(zip(["system", "user", "user", "assistant", "assistant", None, "a\nb"], said))]
    turns += [(2, 0, "assistant", "same"), (2, 0, "assistant", "same"), (None, None, "user", "x")]
    rows = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in rows.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("t")).collect()}
    assert read == {c: [(r or "", t or "") for x, _, r, t in turns if x == c] for c in (1, 2, None)}
    digest = {r["conv_id"]: r for r in chat_format.conversation_digests(rows).collect()}
    assert digest[2]["loss_sha256"] == hashlib.sha256(b"samesame").hexdigest() and digest[2]["loss_chars"] == 8
