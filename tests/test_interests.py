"""Related words and client segments against plain versions.  The requests are made up for the tests."""

import math
import os
import random
from collections import Counter, defaultdict

from souk.operators import interests


def related_by_brute_force(requests, k=10):
    together = defaultdict(Counter)
    for words in requests:
        words = {w.lower() for w in words}
        for a in words:
            together[a].update(words - {a})
    return {(a, rank, b, n) for a, others in together.items()
            for rank, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:k], 1)}


def test_related_words(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Two words", "é"]
    requests = [draw.choices(words, k=draw.choice([1, 2, 5, 9])) for _ in range(300)]
    requests += [["Alone"], ["w1", "W1"], [f"long{i}" for i in range(1200)]]  # the last one fills several blocks
    table = spark.createDataFrame([(str(i), r) for i, r in enumerate(requests)], "request_id string, search_words array<string>")
    assert {tuple(r) for r in interests.related_words(table).collect()} == related_by_brute_force(requests)


def check_segments(searches, found, k=8):
    counts = defaultdict(Counter)
    for client, words in searches:
        counts[client].update(w.lower() for w in words)
    vectors = {c: {w: n / math.sqrt(sum(x * x for x in v.values())) for w, n in v.items()} for c, v in counts.items()}
    assert sorted(r["client_id"] for r in found) == sorted(vectors)
    members = defaultdict(list)
    for r in found:
        members[r["segment"]].append(r["client_id"])
    different = len({tuple(sorted((w, round(x, 9)) for w, x in v.items())) for v in vectors.values()})
    assert set(members) <= set(range(k)) and len(members) == min(k, different)
    centres = {s: Counter() for s in members}
    for s, clients in members.items():
        for c in clients:
            for w, x in vectors[c].items():
                centres[s][w] += x / len(clients)
    size = {s: sum(x * x for x in c.values()) for s, c in centres.items()}
    right = 0
    for r in found:
        v = vectors[r["client_id"]]
        away = {s: math.sqrt(max(0, 1 + size[s] - 2 * sum(x * c[w] for w, x in v.items()))) for s, c in centres.items()}
        assert abs(away[r["segment"]] - r["distance"]) < 1e-6
        right += away[r["segment"]] <= min(away.values()) + 1e-9
    assert right >= 0.99 * len(found)


def test_segments(spark):
    draw = random.Random(3)
    for clients, words in ((400, 40), (30, 3), (5, 9), (60, 1)):
        rows = [(f"c{draw.randrange(clients)}", [f"W{min(int(draw.expovariate(0.2)), words - 1)}" for _ in range(draw.choice([1, 3]))])
                for _ in range(clients * 3)]
        table = spark.createDataFrame(rows, "client_id string, search_words array<string>")
        check_segments(rows, interests.client_segments(table).collect())
    assert interests.client_segments(table.limit(0)).count() == 0
