"""SentencePiece encoding that knows which bytes of the text each piece stands for, and decoding.

A text is first normalised: at each place, the longest prefix that the model's
compiled character map knows is replaced, extra spaces go if the model says so,
and the others become ``▁``.  Every byte of the result keeps where its source
begins, so a piece's place in the normalised text gives its place in the text.
Pieces are then merged, the best score first.  Characters outside the
vocabulary become one piece for each of their bytes.  Most words of a batch are
known from earlier ones; the new ones are merged together, a step of each at a time.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
import struct
import sys
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from souk.llm.workers import Remembered, held, small_batches
from souk.sources.tables import read_table

SPACE = "▁"
_SPACE = np.frombuffer(SPACE.encode(), np.uint8)

# A long text is normalised in spans of so many characters, cut before a space between two words.
SPAN = 1 << 18

# Bytes of texts whose new words are merged together, and letters of the longest of these words.
BATCH_BYTES, TOGETHER = 1 << 20, 40
_CUT = re.compile(r"(?<=\w) (?=\w)")

# Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# The library writes an unknown piece like this.
UNKNOWN_TEXT = " ⁇ "

# Each byte that is not part of a character becomes a replacement character.
codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        size = {0: 0, 1: 8, 5: 4}.get(key & 7)
        if size == 0:
            yield key >> 3, varint()
            continue
        if size is None:
            size = varint()
        yield key >> 3, message[at:at + size]
        at += size


class CharacterMap:
    """What a compiled character map replaces: a double-array trie over bytes, then the replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = array("I", compiled[4:4 + size])
        self.texts = compiled[4 + size:]
        root = self._offset(self.units[0]) if size else 0
        self.begins = [bool(size) and self.units[root ^ b] & 0x800000FF == b for b in range(256)]

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest known prefix of ``text[at:]``, 0 if there is none, and its replacement."""
        node, length, value = self._offset(self.units[0]), 0, 0
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._offset(unit)
            if unit & 256:  # a key ends here
                length, value = i + 1 - at, self.units[node] & 0x7FFFFFFF
        return length, self.texts[value:self.texts.index(0, value)] if length else b""

    def replaced(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The text after all replacements, and for each of its bytes where the source of that character begins."""
        data = np.frombuffer(text, np.uint8)
        source = np.maximum.accumulate(np.where(data & 0xC0 == 0x80, 0, np.arange(len(data))), dtype=np.int64)
        if not any(self.begins):
            return data, source
        bytes_out, sources, same, at = [], [], 0, 0
        while at < len(text):
            length, value = self.longest(text, at) if self.begins[text[at]] else (0, b"")
            if length:
                bytes_out += [data[same:at], np.frombuffer(value, np.uint8)]
                sources += [source[same:at], np.full(len(value), at)]
                same = at = at + length
            else:
                at += 1
                while at < len(text) and text[at] & 0xC0 == 0x80:
                    at += 1
        return np.concatenate([*bytes_out, data[same:]]), np.concatenate([*sources, source[same:]])


class Normalizer:
    def __init__(self, spec: bytes, mark_last: bool = False):
        """``mark_last``: words end in the space mark instead of beginning with it."""
        values = dict(_fields(spec))
        self.map = CharacterMap(values.get(2, b""))
        self.dummy, self.trim, self.escape = (bool(values.get(field, 1)) for field in (3, 4, 5))
        self.mark_last = mark_last

    def normalized(self, text: str, first: bool = True, last: bool = True) -> tuple[str, np.ndarray]:
        """The normalised text, and where the source of each of its bytes begins, and of the end.

        ``first`` and ``last`` tell whether the text is a whole one's first and last part."""
        raw = text.encode("utf-8", "replace")
        if not raw:
            return "", np.zeros(1, np.int64)
        data, source = self.map.replaced(raw)
        end = len(raw)
        if self.trim:
            spaces = data == 32
            kept = ~(spaces & np.append(first, spaces[:-1])[:len(spaces)])
            data, source = data[kept], source[kept]
            if first and last and not len(data):
                return "", np.zeros(1, np.int64)
        mark = _SPACE if self.escape else np.full(1, 32, np.uint8)
        if self.escape:
            times = np.where(data == 32, 3, 1)
            spaces = np.flatnonzero(np.repeat(data == 32, times))
            data, source = np.repeat(data, times), np.repeat(source, times)
            data[spaces] = np.tile(mark, len(spaces) // 3)
        if self.dummy and first and not self.mark_last:
            data = np.append(mark, data)
            source = np.append(np.full(len(mark), source[0] if len(source) else end), source)
        if self.trim and last:
            left = len(data)
            while left and np.array_equal(data[left - len(mark):left], mark):
                left -= len(mark)
                end = int(source[left])
            data, source = data[:left], source[:left]
        if self.dummy and last and self.mark_last:
            data, source = np.append(data, mark), np.append(source, np.full(len(mark), end))
        return data.tobytes().decode(), np.append(source, end)


class WordMerger:
    """Merges many words at once, by a table of all pairs of pieces that make a third."""

    # Sorts after all pairs that make a piece, and after all places of a word's pairs.
    NONE = (1 << 30) - 1

    def __init__(self, ids: dict[str, int], order: dict[str, float]):
        """``order``: pairs with the least number are joined first, and the leftmost of those."""
        self.letters = np.full(sys.maxunicode + 1, -1, np.int64)
        self.letters[[ord(text) for text in ids if len(text) == 1]] = [i for text, i in ids.items() if len(text) == 1]
        ranks = {number: rank for rank, number in enumerate(sorted(set(order.values())))}
        joins = sorted((ids[text[:i]] << 32 | ids[text[i:]], ranks[order[text]], joined) for text, joined in ids.items()
                       for i in range(1, len(text)) if text[:i] in ids and text[i:] in ids)
        self.pairs, self.ranks, self.joined = np.array([*joins, (self.NONE << 32, self.NONE, 0)], np.int64).T.copy()

    def merged(self, words: list[str]) -> list[bytes | None]:
        """Piece ids of each word as 32-bit numbers; None if a letter is outside the vocabulary."""
        if not words:
            return []
        ids = self.letters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        bounds = np.cumsum([0, *map(len, words)])
        begins, end = bounds[:-1], len(ids)
        known = np.minimum.reduceat(ids, begins) >= 0
        # Neighbours of each piece, which stands at its first letter; before and after a word is ``end``, which joins with nothing.
        ids = np.append(ids, self.NONE)
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        after[bounds[1:] - 1] = before[begins] = end

        def look_up(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            pair = ids[left] << 32 | ids[after[left]]
            at = np.searchsorted(self.pairs, pair)
            at[self.pairs[np.minimum(at, len(self.pairs) - 1)] != pair] = len(self.pairs) - 1
            return self.ranks[at] << 32 | left, self.joined[at]

        due, becomes = look_up(np.arange(end))
        while True:
            first = np.minimum.reduceat(due, begins)
            left = first[first < self.NONE << 32] & 0xFFFFFFFF
            if not len(left):
                break
            gone = after[left]
            ids[left], after[left] = becomes[left], after[gone]
            before[after[gone]] = left
            ids[gone], due[gone] = -1, self.NONE << 32
            changed = np.append(left, before[left])
            changed = changed[changed < end]
            due[changed], becomes[changed] = look_up(changed)
        stays = ids[:-1] >= 0
        ends = (np.append(0, np.cumsum(stays))[bounds] * 4).tolist()
        data = ids[:-1][stays].astype(np.int32).tobytes()
        return [data[a:b] if whole else None for whole, a, b in zip(known.tolist(), ends, ends[1:])]


class PieceModel:
    """Encodes and decodes by the pieces of a model file of the kind BPE with byte fallback."""

    def __init__(self, file: bytes):
        pieces, trainer, normalizer = [], {}, b""
        for field, value in _fields(file):
            if field == 1:
                piece = dict(_fields(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                normalizer = value
        if trainer.get(3) != 2 or not trainer.get(35) or {kind for _, _, kind in pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only BPE models with byte fallback and without symbols of their own can be read")
        self.normalizer = Normalizer(normalizer, bool(trainer.get(24)))
        self.ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == NORMAL}
        self.order = {text: -score for text, score, kind in pieces if kind == NORMAL}
        self.bytes = {int(text[3:5], 16): i for i, (text, _, kind) in enumerate(pieces) if kind == BYTE}
        self.begin, self.end = ([i for i, (text, _, kind) in enumerate(pieces) if kind == CONTROL and text == name]
                                for name in (trainer.get(46, b"<s>").decode(), trainer.get(47, b"</s>").decode()))
        written = {NORMAL: lambda text: text.replace(SPACE, " ").encode(), UNKNOWN: lambda _: UNKNOWN_TEXT.encode(),
                   CONTROL: lambda _: b"", BYTE: lambda text: bytes([int(text[3:5], 16)])}
        self.written = pa.array([written[kind](text) for text, _, kind in pieces], pa.large_binary())
        self.marked = np.array([kind == NORMAL and text.startswith(SPACE) for text, _, kind in pieces])
        self.sizes = np.array([len(text.encode()) if kind == NORMAL else kind == BYTE for text, _, kind in pieces], np.int64)
        # No piece goes on after a space that follows other letters, so a text can be merged word by word.
        apart = not any(SPACE in text.lstrip(SPACE) for text in self.ids)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s:.+)")
        self.merged = Remembered(lambda word: array("i", self.merge(word)).tobytes())
        self.merger = WordMerger(self.ids, self.order)

    def merge(self, word: str) -> list[int]:
        """Piece ids of a word: join the neighbours whose piece has the best score, the leftmost first."""
        parts, n, order = list(word), len(word), self.order
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(order[pair], i, pair) for i in range(n - 1) if (pair := word[i:i + 2]) in order]
        heapq.heapify(waiting)
        while waiting:
            _, left, pair = heapq.heappop(waiting)
            right = after[left]
            if right >= n or not parts[left] or parts[left] + parts[right] != pair:
                continue  # one of the two has grown or gone since
            parts[left], parts[right] = pair, ""
            after[left] = end = after[right]
            if end < n:
                before[end] = left
                if (pair := parts[left] + parts[end]) in order:
                    heapq.heappush(waiting, (order[pair], left, pair))
            if (first := before[left]) >= 0 and (pair := parts[first] + parts[left]) in order:
                heapq.heappush(waiting, (order[pair], first, pair))
        ids = []
        for part in filter(None, parts):
            if part in self.ids:
                ids.append(self.ids[part])
            else:
                ids += map(self.bytes.__getitem__, part.encode())
        return ids

    def _spans(self, text: str) -> Iterator[tuple[list[str], np.ndarray, int]]:
        """The text's words, where each byte of them comes from, and the text's bytes; a long text in several spans."""
        at = 0
        while at < len(text):
            cut = _CUT.search(text, at + SPAN) if len(text) - at > SPAN else None
            upto = cut.start() if cut else len(text)
            words, source = self.normalizer.normalized(text[at:upto], at == 0, upto == len(text))
            yield self.words.findall(words), source, len(text[at:upto].encode("utf-8", "replace"))
            at = upto

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of each text's pieces with the begin and end ids, and where each begins and ends in the UTF-8 bytes.

        The last piece of a character that is spelled in bytes spans it, the ones before it span nothing."""
        self.merged.forget()
        spans = [list(self._spans(text)) if len(text) <= SPAN else self._spans(text) for text in texts]
        new = {word for parts in spans if isinstance(parts, list) for words, _, _ in parts for word in words
               if word not in self.merged and len(word) <= TOGETHER}
        for word, ids in zip(new, self.merger.merged(list(new))):
            if ids is not None:
                self.merged.remember(word, ids)
        return [self._pieces(parts) for parts in spans]

    def _pieces(self, spans: Iterable[tuple[list[str], np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, places, done = [self.begin], [np.zeros(len(self.begin), np.int64)], 0
        ends = list(places)
        for words, source, size in spans:
            found = np.frombuffer(b"".join(map(self.merged.__getitem__, words)), np.int32)
            bounds = source[np.append(0, np.cumsum(self.sizes[found]))] + done
            ids.append(found)
            places.append(bounds[:-1])
            ends.append(bounds[1:])
            done += size
        last = np.full(len(self.end), done)
        return tuple(np.concatenate(column).astype(np.int32) for column in ((*ids, self.end), (*places, last), (*ends, last)))

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for; the mark that normalising puts before a text is left out."""
        written = self.written.take(pa.array(ids))
        out = written.buffers()[2].to_pybytes() if len(ids) else b""  # the pieces lie there end to end
        normalizer = self.normalizer
        if normalizer.dummy or normalizer.trim:
            said = np.flatnonzero(np.isin(ids, self.begin + self.end, invert=True))
            if len(said) and self.marked[ids[said[0]]]:
                out = out.lstrip(b" ") if normalizer.trim else out[1:]
        return out.decode("utf-8", "each_byte")


def encoded_texts(docs: DataFrame, model_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs``, with the pieces of its ``text`` and the text that they give back.

    ``token_ids`` include the begin and end ids; ``begins`` and ``ends`` are the
    byte offsets of each piece in the UTF-8 text; ``decoded`` is what the ids say.
    Null texts count as empty.  Each row gives one row, repeated or not, and
    columns that are not kept are ignored."""
    with open(model_file, "rb") as file:  # read once, on the driver, and sent along
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = held(model_file, lambda: PieceModel(model.value))
        for batch in small_batches(batches, limit=BATCH_BYTES):
            found = pieces.encode([text.as_py() or "" for text in batch["text"]])
            ends = np.cumsum([0, *(len(ids) for ids, _, _ in found)], dtype=np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate(column)) for column in zip(*found)]
            decoded = pa.array([pieces.decode(ids) for ids, _, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in keep), *lists, decoded],
                                             [*keep, "token_ids", "begins", "ends", "decoded"])

    rows = docs.select(*keep, F.col("text").cast("string").alias("text"))
    kept = [f"`{field.name}` {field.dataType.simpleString()}" for field in docs.select(*keep).schema]
    return rows.mapInArrow(run, ", ".join([*kept, "token_ids array<int>, begins array<int>, ends array<int>, decoded string"]))


@F.arrow_udf(BinaryType())
def little_endian(ids: pa.Array) -> pa.Array:
    """Each array of numbers as bytes, four for each number, the lowest first."""
    return pa.array([numbers.values.to_numpy().astype("<u4").tobytes() for numbers in ids], pa.binary())


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of pieces of every document, digest of their ids and digest of the text that they give back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded_texts(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(little_endian("token_ids"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
