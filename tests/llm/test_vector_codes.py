"""Vector codes against a brute-force version, with many equal distances.  All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np

from souk.llm.vector_codes import EntryTree, embedding_codes, squares


def by_brute_force(rows, parts=4, entries=256, rounds=4):
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            mine = {}
            for v in cut:
                mine.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(mine[i]) for c in zip(*mine[i])] if i in mine else e for i, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(d for d, _ in f) for f in found]
    of_label = {}
    for (_, _, label), error in zip(kept, errors):
        of_label[label] = of_label.get(label, 0) + error
    return sorted((i, "".join(f"{c:02x}" for _, c in f), e, of_label[label], digest)
                  for (i, _, label), f, e in zip(kept, found, errors))


def rows_of(n, seed, steps):
    draw = random.Random(seed)
    rows = [(i, [draw.randrange(-steps, steps + 1) / 1024 for _ in range(8)], draw.choice([1, 2, None])) for i in range(n)]
    return rows + [rows[0], rows[0], (n, None, 1), (n + 1, [float("nan")] * 8, 1), (n + 2, [None] + [0.5] * 7, 1),
                   (n + 3, [float("inf")] * 8, None), (-5, [0.0] * 8, 2), (n + 4, [-0.0001] * 8, 2)]


def codes(spark, folder, rows):
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<float>, label int, error int")
    table.write.parquet(f"{folder}/embeddings.parquet")
    return sorted(tuple(row) for row in embedding_codes(spark, str(folder)).collect())


def test_codes(spark, tmp_path):
    for n, steps in ((330, 3), (280, 900), (20, 2)):
        rows = rows_of(n, n, steps)
        assert codes(spark, tmp_path / str(n), rows) == by_brute_force(rows)


def test_no_vectors(spark, tmp_path):
    assert codes(spark, tmp_path, [(1, None, 1)]) == []


def test_tree_finds_the_lowest_of_equally_near_entries():
    draw = np.random.default_rng(4)
    for largest, n in ((1, 256), (4, 256), (1 << 24, 256), (1000, 5), (0, 100)):
        entries, rows = (draw.integers(-largest, largest + 1, (k, 6)) for k in (n, 2000))
        index, least = EntryTree(entries).nearest(rows)
        exact = ((rows[:, None] - entries) ** 2).sum(axis=2)
        assert (index == exact.argmin(axis=1)).all() and (least == exact.min(axis=1)).all()
        assert (squares(rows, entries) == exact).all()
