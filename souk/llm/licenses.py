"""Find licence notices and whole licences in documents, whatever their case, punctuation and small changes of wording.

Passages of any place and length in a text, across lines, are compared with
licence templates by the Dice coefficient of their word pairs.  A similar
passage has a fixed share of the template's pairs, so only texts that hold as
many are searched, and only passages that begin and end with such pairs.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.sources.tables import read_table

LEAST_DICE = 0.8

NOTICES = "array<struct<line: int, n_lines: int, license: string, dice: double, notice: string>>"

# Notices by which works state their licence, by SPDX identifier, in the licences' own suggested words.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction.'],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Licensed under CC0 1.0 Universal."],
    "Proprietary": ["All rights reserved."],
}


def with_full_texts(templates: dict[str, list[str]]) -> dict[str, list[str]]:
    """The notices and the whole licences of the folder ``license_texts``, whose files are named by SPDX identifier."""
    out = {name: list(texts) for name, texts in templates.items()}
    for file in sorted(files("souk.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        out.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return out


_WORD = re.compile(r"\w+(?:\.\d+)*")


def word_pairs(words: list[str]) -> set[tuple[str, str]]:
    """Distinct pairs of neighbouring words, with one for the beginning and one for the end."""
    return set(zip(["", *words], [*words, ""])) if words else set()


class Template:
    """One template: its word pairs, and how many of them a similar passage has at least."""

    def __init__(self, name: str, text: str, least: float):
        words = _WORD.findall(text.lower())
        self.name, self.least, self.pairs = name, least, word_pairs(words)
        self.first, self.last = words[0], words[-1]
        self.inner = {pair for pair in self.pairs if all(pair)}
        # Both sets share least / (2 - least) of the template at least; two of its pairs are its beginning and end.
        self.needed = max(1, math.ceil(least / (2 - least) * len(self.pairs) - 1e-9) - 2)
        self.largest = (2 / least - 1) * len(self.pairs)

    def passages(self, words: list[str]) -> list[tuple[float, int, int, int]]:
        """Dice coefficient, first word, end and shared pairs of similar passages that do not overlap, the best first."""
        hits = [i for i, pair in enumerate(zip(words, words[1:])) if pair in self.inner]
        at = set(hits)
        # A passage gains by every pair of the template next to it, so the best ones begin and end where runs of them do.
        begins = [i for i in hits if i - 1 not in at or words[i] == self.first]
        ends = [i + 2 for i in hits if i + 1 not in at or words[i + 1] == self.last]
        found = []
        for begin in begins:
            # Pairs can repeat, but a passage of more than twice the words that its size allows is no notice.
            limit = begin + int(2 * self.largest)
            if bisect_left(hits, limit) - bisect_left(hits, begin) < self.needed:
                continue
            held, upto = {("", words[begin])}, begin
            shared = int(("", words[begin]) in self.pairs)
            best = None
            for end in ends[bisect_left(ends, begin + 2):]:
                if end > limit or len(held) > self.largest:
                    break
                new = set(zip(words[upto:end - 1], words[upto + 1:end])) - held
                held |= new
                shared += len(new & self.inner)
                upto = end - 1
                both = shared + ((words[end - 1], "") in self.pairs)
                dice = 2 * both / (len(held) + 1 + len(self.pairs))
                if dice >= self.least and (best is None or dice > best[0]):
                    best = dice, begin, end, both
            if best:
                found.append(best)
        return apart(sorted(found, key=lambda x: (-x[0], x[1])))


def apart(passages: list[tuple]) -> list[tuple]:
    """Passages, by their second and third value, without those that overlap an earlier one of the list."""
    begins: list[int] = []
    kept: list[tuple] = []
    for passage in passages:
        i = bisect_left(begins, passage[1])
        if (i == 0 or kept[i - 1][2] <= passage[1]) and (i == len(kept) or passage[2] <= begins[i]):
            begins.insert(i, passage[1])
            kept.insert(i, passage)
    return kept


class Templates:
    """Licence templates by their word pairs."""

    def __init__(self, templates: dict[str, list[str]], least: float):
        self.held = [Template(name, text, least) for name, texts in templates.items() for text in texts]

    def notices(self, text: str) -> list[dict]:
        """Notices in a text, in order; where passages overlap, the one that shares most with its template."""
        words = _WORD.findall(text.lower())
        pairs = set(zip(words, words[1:]))
        likely = [t for t in self.held if len(pairs) >= t.needed and len(t.inner & pairs) >= t.needed]
        if not likely:
            return []
        spans = [(m.start(), m.end(), w) for m in _WORD.finditer(text) for w in _WORD.findall(m[0].lower())]
        words = [w for _, _, w in spans]
        found = [(*passage, t.name) for t in likely for passage in t.passages(words)]
        out = []
        for dice, begin, end, _, name in apart(sorted(found, key=lambda x: (-x[3], -x[0], x[1]))):
            a, b = spans[begin][0], spans[end - 1][1]
            while b < len(text) and not text[b].isspace() and not text[b].isalnum():  # closing punctuation
                b += 1
            out.append({"line": text.count("\n", 0, a), "n_lines": text.count("\n", a, b) + 1, "license": name, "dice": dice,
                        "notice": text[a:b]})
        return out


def license_notices(text: Column, templates: dict[str, list[str]] | None = None, least: float = LEAST_DICE) -> Column:
    """Notices in each whole text, as an array; null and empty texts have none.

    A notice has its first ``line`` (from 0), ``n_lines``, ``license``, ``dice`` and the ``notice`` as written."""
    held: list[Templates] = []

    @F.arrow_udf(NOTICES)
    def find(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(Templates(templates or with_full_texts(TEMPLATES), least))
        return pa.array([held[0].notices(t.as_py() or "") for t in texts], pa.list_(pa.struct([
            ("line", pa.int32()), ("n_lines", pa.int32()), ("license", pa.string()), ("dice", pa.float64()),
            ("notice", pa.string())])))

    return find(text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences it names and where; repeated rows get a row each."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", license_notices(docs["text"]).alias("notices")).select(
        "doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
