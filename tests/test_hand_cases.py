"""Small hand-built cases of the rules, including odd rows."""

import datetime as dt

from souk.operators import chat as C
from souk.operators import products as P
from souk.operators import wordlists as wl
from souk.sources.product_files import read_products

NOW = 1775001600000
T0 = dt.datetime(2026, 3, 1)


def files(spark, *bodies):
    rows = [(f"f{i}.json", T0 + dt.timedelta(hours=i), len(b), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, size_bytes bigint, body string")


def updates(spark, rows):
    return spark.createDataFrame(
        [(seq, lst, act, w, f"2026-02-0{1 + seq % 8}T00:00:00Z" if lst == "products" else None, "api", f"r{seq}")
         for seq, lst, act, w in rows],
        "seq bigint, list_name string, action string, word string, timestamp string, source string, request_id string")


def test_timestamps(spark):
    body = ('[{"created_at": 1700000000.5, "updated_at": "1700000000.5"},'
            ' {"created_at": "2023-10-01T12:00:00Z", "updated_at": "junk"},'
            ' {"created_at": "", "updated_at": null}, {"created_at": "2023-10"}]')
    got = [(r["created_at"], r["updated_at"]) for r in
           read_products(files(spark, body), NOW).orderBy("position").collect()]
    assert got == [(1700000000000, 1700000000500), (1696161600000, NOW), (NOW, None), (NOW, None)]


def test_price_stock_and_shapes(spark):
    body = ('[{"price": "12.5", "stock": 3.9, "tags": "one"}, {"price": {"amount": "x"}, "stock": "3.9"},'
            ' {"price": null, "stock": {"available": "7"}, "tags": 5, "images": "pic", "specifications": "s"},'
            ' {"price": {"amount": 2}}, 7, {"price": 1}]')
    rows = read_products(files(spark, body, "junk", "", "[1, 2]"), NOW).orderBy("position").collect()
    assert [tuple(r["price"]) if r["price"] else None for r in rows] == [
        (12.5, "USD"), (0.0, "USD"), (0.0, "USD"), (2.0, "USD")]
    assert [tuple(r["stock"]) if r["stock"] else None for r in rows] == [(3, 0), (0, 0), (7, 0), None]
    assert [r["tags"] for r in rows] == [["one"], None, [], None]
    assert (rows[2]["images"], rows[2]["specifications"]) == ([], {})


def test_word_list_keeps_first_add_after_last_remove(spark):
    ups = updates(spark, [(1, "products", "ADD", " Ban "), (2, "products", "ADD", "ban"),
                          (3, "products", "REMOVE", "BAN"), (4, "products", "ADD", "ban"),
                          (5, "products", "add", "x"), (6, "products", "DELETE", "ban"), (7, "products", "ADD", "  ")])
    got = [(r["word"], r["added_seq"], r["position"]) for r in wl.current_list(ups, wl.PRODUCTS).collect()]
    assert got == [("ban", 4, 1)]


def test_whole_word_scan_counts_independently(spark):
    ups = updates(spark, [(1, "products", "ADD", "red"), (2, "products", "ADD", "red bolt"),
                          (3, "products", "ADD", "бан"), (4, "products", "ADD", "c++")])
    recs = spark.createDataFrame(
        [("f", 0, "1", "red bolt", [" C++ "]), ("f", 1, "2", "БАН банан бан", None), ("f", 2, "3", None, ["ok"])],
        "_source_file string, position int, product_id string, description string, tags array<string>")
    scanned = {r["position"]: r for r in P.scan_products(recs, P.current_entries(ups)).collect()}
    assert (scanned[0]["desc_scan"]["profanity_count"], scanned[0]["desc_scan"]["banned_words_found"]) == (
        2, ["red bolt", "red"])
    assert (scanned[0]["tag_scan"]["profanity_count"], scanned[0]["tag_scan"]["banned_words_found"]) == (1, ["c++"])
    assert scanned[1]["desc_scan"]["profanity_count"] == 2
    assert scanned[2]["desc_scan"] is None
    masked = {r["position"]: r for r in P.mask_products(P.scan_products(recs, P.current_entries(ups))).collect()}
    assert masked[0]["filtered_description"] == "********"
    assert masked[0]["filtered_tags"] == [" C++ "]


def test_chat_censor_and_blocks(spark):
    ups = updates(spark, [(1, "chat", "add", "бан"), (2, "chat", "add", "плохоеслово")])
    msgs = spark.createDataFrame(
        [(10, "m1", "user1", "user2", "банан", "t"), (11, "m2", "user2", "user1", "плохоеслово", "t"),
         (13, "m3", "user1", "user2", "hi", "t"), (15, "m4", "user1", "user2", "again", "t"),
         (16, "m5", "user1", "user2", None, "t")],
        "seq bigint, message_id string, sender string, receiver string, content string, timestamp string")
    blocks = spark.createDataFrame([(12, "user2", "user1", "block", T0), (14, "user2", "user1", "unblock", T0),
                                    (14, "user2", "user1", "mute", T0)],
                                   "seq bigint, user_id string, blocked_user_id string, action string, event_time timestamp")
    got = {r["seq"]: (r["filtered_content"], r["was_blocked"], r["was_filtered"])
           for r in C.moderate_as_of(msgs, blocks, ups).collect()}
    assert got == {10: ("***ан", False, True), 11: ("*" * 11, False, True), 13: ("[BLOCKED]", True, False),
                   15: ("again", False, False)}
