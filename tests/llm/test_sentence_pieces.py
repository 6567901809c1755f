"""Encoding by pieces against the public library.  All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from souk.llm.sentence_pieces import Normalizer, PieceModel, encoded_texts, little_endian

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ALPHABET = ["a", "e", "n", "t", "th", "ing", " ", " ", "  ", "\n", "\t", "é", "ß", "漢", "字", "🙂", "▁", "​", "ﬁ", "½", "é", " ",
            "´", "0", "1", ".", "<s>", "<0x41>", "\x00", "ｶﾞ", "Ⅷ", "　"]
WORDS = ["the", "unbelievable", "of", "antidisestablishmentarianism", "größer", "information", "xzqj", "ooooooooo", "année"]


def texts():
    draw = random.Random(5)
    made = ["".join(draw.choices(ALPHABET, k=draw.choice([1, 2, 5, 30, 200]))) for _ in range(600)]
    return ["", " ", "  ", "\n", "a", " a", "a ", "▁", "▁▁ a", "the " * 50, "x" * 5000, " " * 300, "漢" * 700, " ".join(WORDS), *made]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as file:
        return PieceModel(file.read())


def byte_place(text, place):
    return len(text[:place].encode())


def test_pieces_spans_and_decoding_equal_the_library(library, model):
    for text, (ids, begins, ends) in zip(texts(), model.encode(texts())):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True), text
        assert model.decode(ids) == library.decode(ids.tolist()), text
        pieces = library.encode(text, return_type="proto").pieces
        assert list(zip(begins.tolist(), ends.tolist()))[1:-1] == [(p.begin, p.end) for p in pieces], text


def test_any_ids_decode_as_in_the_library(library, model):
    draw = random.Random(6)
    for _ in range(500):
        ids = [draw.choice([draw.randrange(32000), draw.randrange(300)]) for _ in range(draw.randrange(12))]
        assert model.decode(np.array(ids, np.int32)) == library.decode(ids), ids


def test_long_texts_are_cut_without_a_trace(model, monkeypatch):
    text = " ".join(texts())
    whole = [column.tolist() for column in model.encode([text])[0]]
    monkeypatch.setattr("souk.llm.sentence_pieces.SPAN", 50)
    assert [column.tolist() for column in model.encode([text])[0]] == whole


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc_cf"])
def test_character_maps_equal_the_library(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    own = Normalizer(library.serialized_normalizer_spec())
    for text in texts():
        normal, source = own.normalized(text)
        expected, places = library.normalize(text, with_offsets=True)
        assert normal == expected, text
        assert [source[byte_place(normal, i)] for i in range(len(normal) + 1)] == [byte_place(text, p) for p in places], text


def test_documents(spark, library):
    rows = [(1, None, 1), (2, "", 2), (3, "one  two ▁", 3), (3, "one  two ▁", 3), (None, "漢字 " * 3000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, begins int")
    found = encoded_texts(docs, MODEL)
    digests = found.select("doc_id", "decoded", little_endian("token_ids").alias("packed")).collect()
    assert len(digests) == len(rows)
    for (doc_id, text, _), row in zip(rows, digests):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (row["doc_id"], row["decoded"]) == (doc_id, library.decode(ids))
        assert hashlib.sha256(row["packed"]).digest() == hashlib.sha256(np.array(ids, "<u4").tobytes()).digest()
    assert encoded_texts(docs.limit(0), MODEL).count() == 0
