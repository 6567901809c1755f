"""Repair the turns of conversations: at most one system message first, then user and assistant in turn.

Each conversation reaches one task, sorted by turn, and streams through it: a
small table holds, for every role that may have spoken last, the least cost of
having repaired all turns so far.  One byte for each of these and each turn
tells how that cost came about.  When the conversation ends, these bytes are
followed back, and its turns are read again and given out repaired.  Both lie
in memory for most conversations, and in the task's own scratch files for a
giant one; a task that is lost begins anew.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What an edit costs: keep a turn, give it the role that is next, delete it, insert an empty turn.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
UNFINISHED_COST = 1  # for a truncated turn that stays

WHITE = " \t\n\v\f\r"

# Who spoke last: nobody, the system, the user or the assistant; and who is then, by the letter of a role.
_THEN = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_NEXT = (2, 2, 3, 2)  # who speaks next if not the system
_ROLES = (None, "system", "user", "assistant")
_DONE = (0, 3)  # a conversation may end after these

# What can happen from one turn to the next, in the order of characters.
_STEPS = sorted([DELETE, KEEP, REROLE, INSERT + KEEP, INSERT + REROLE])
_FAR = 1 << 60

# Bytes of a conversation that stay in memory, turns that are followed back at a time, and turns given out together.
IN_MEMORY, BLOCK, ROWS, ROWS_BYTES = 1 << 23, 1 << 16, 10_000, 1 << 22

COLUMNS = ["conv_id", "turn", "said_role", "fault", "edit", "role", "text"]


def _moves(letter: str, fault: str | None) -> list[tuple[int, int, int, int]]:
    """``(last speaker before, step, last speaker after, cost)`` of all steps over a turn of this role and fault."""
    moves = []
    for before in range(4):
        for number, step in enumerate(_STEPS):
            cost = sum(map(COSTS.__getitem__, step))
            if step == DELETE:
                moves.append((before, number, before, cost))
            elif fault not in ("blank", "duplicate"):
                speaker = _NEXT[before] if step[0] == INSERT else before
                after = _NEXT[speaker] if step[-1] == REROLE else _THEN[speaker].get(letter)
                if after:
                    moves.append((before, number, after, cost + UNFINISHED_COST * (fault == "truncated")))
    return moves


_MOVES = {(letter, fault): _moves(letter, fault)
          for letter in ("s", "u", "a", "") for fault in (None, "blank", "duplicate", "truncated")}


class Conversation:
    """The turns of one conversation so far, and the cheapest ways to repair them."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns = conv_id, 0
        self.cost, self.order = [0, _FAR, _FAR, _FAR], [0, 0, 0, 0]
        self.steps, self.texts = (SpooledTemporaryFile(IN_MEMORY) for _ in range(2))
        self.last: tuple | None = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        said = text.rstrip(WHITE)
        fault = ("blank" if not said else "duplicate" if repeated or self.last == (turn, role, text)
                 else "truncated" if said[-1] not in ".!?" else None)
        self.last = (turn, role, text)
        letter = role[:1] if role[:1] in ("s", "u", "a") else ""
        best: list[tuple | None] = [None] * 4
        cost, order = self.cost, self.order
        for before, step, after, price in _MOVES[letter, fault]:
            # Edits before this turn differ within their common length, so their order decides before the step does.
            way = (cost[before] + price, order[before], step, before)
            if best[after] is None or way < best[after]:
                best[after] = way
        self.cost = [min(way[0], _FAR) if way else _FAR for way in best]
        ways = sorted(way[1:3] for way in best if way and way[0] < _FAR)
        self.order = [ways.index(way[1:3]) if way and way[0] < _FAR else 0 for way in best]
        self.steps.write(bytes(way[2] * 4 + way[3] if way else 0 for way in best))
        pickle.dump((turn, role, text, fault), self.texts)
        self.turns += 1

    def _chosen(self) -> str:
        """Follow the cheapest way back, and write each turn's step where its bytes were; what is inserted at the end."""
        ends = []
        for speaker in range(4):
            inserted, then = "", speaker
            while then not in _DONE:
                inserted, then = inserted + INSERT, _NEXT[then]
            ends.append((self.cost[speaker] + COSTS[INSERT] * len(inserted), self.order[speaker], speaker, inserted))
        _, _, speaker, inserted = min(ends)
        for begin in range((self.turns - 1) // BLOCK * BLOCK, -1, -BLOCK):
            self.steps.seek(begin * 4)
            block = bytearray(self.steps.read(min(BLOCK, self.turns - begin) * 4))
            for at in range(len(block) - 4, -1, -4):
                block[at], speaker = divmod(block[at + speaker], 4)
            self.steps.seek(begin * 4)
            self.steps.write(block)
        return inserted

    def repaired(self) -> Iterator[tuple]:
        """A row of ``COLUMNS`` for every turn, deleted ones included, and for every inserted one."""
        inserted = self._chosen()
        self.steps.seek(0)
        self.texts.seek(0)
        speaker = 0
        for begin in range(0, self.turns, BLOCK):
            for step in self.steps.read(BLOCK * 4)[::4]:
                turn, role, text, fault = pickle.load(self.texts)
                edits = _STEPS[step]
                if edits[0] == INSERT:
                    speaker = _NEXT[speaker]
                    yield self.conv_id, None, None, None, INSERT, _ROLES[speaker], ""
                edit, given = edits[-1], role
                if edit == REROLE:
                    speaker = _NEXT[speaker]
                    given = _ROLES[speaker]
                elif edit == KEEP:
                    speaker = _THEN[speaker][role[:1]]
                yield self.conv_id, turn, role, fault, edit, given, text
        for _ in inserted:
            speaker = _NEXT[speaker]
            yield self.conv_id, None, None, None, INSERT, _ROLES[speaker], ""
        self.steps.close()
        self.texts.close()


def _frames(rows: Iterator[tuple], columns: list[str], whole: tuple[str, ...]) -> Iterator[pd.DataFrame]:
    """The rows in frames of a bounded size; the columns ``whole`` hold whole numbers or nothing."""
    def frame() -> pd.DataFrame:
        made = pd.DataFrame(held, columns=columns)
        return made.astype({name: "Int64" for name in whole})

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) >= ROWS or size >= ROWS_BYTES:
            yield frame()
            held, size = [], 0
    if held:
        yield frame()


def _repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        current = None
        for frame in frames:
            for known, conv_id, numbered, turn, role, text, repeated in frame.itertuples(index=False, name=None):
                conv_id = conv_id if known else None
                if current is None or conv_id != current.conv_id:
                    if current:
                        yield from current.repaired()
                    current = Conversation(conv_id)
                current.add(turn if numbered else None, role, text, repeated)
        if current:
            yield from current.repaired()

    return _frames(rows(), COLUMNS, ("conv_id", "turn"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """All turns of ``turns(conv_id, turn, role, text)`` with the cheapest repair of each conversation.

    ``edit`` is K (kept), R (another role), D (deleted; not part of the result)
    or I (inserted, with an empty text); ``role`` and ``text`` are the repaired
    ones, ``said_role`` the one before.  ``fault`` is the first that holds:

    * ``blank``: nothing but ASCII white space; the turn must go;
    * ``duplicate``: the same role said the same earlier; the turn must go;
    * ``truncated``: the last letter is none of ``.!?``.

    Of equally cheap repairs, the one whose edits come first in the order of
    characters is taken.  Only the first letter of a role counts (s, u or a);
    others need a new role.  Turns without a number come first; equal numbers are
    ordered by role and text.  Null roles and texts count as empty, and null
    ``conv_id`` is one conversation.  Other columns are ignored.

    A conversation's rows lie together and in order, also for what follows
    without a shuffle."""
    known = turns.select(F.col("conv_id").isNotNull().alias("known"), F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("conv_id"),
                         F.col("turn").isNotNull().alias("numbered"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = known.withColumn("said", F.sha2(F.concat_ws(" ", "known", "conv_id", "role", F.sha2("text", 256)), 256))
    place = F.struct("numbered", "turn")
    again = said.groupBy("said").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1").select("said", "first")
    rows = said.join(again, "said", "left").select(
        *known.columns, F.coalesce(place > F.col("first"), F.lit(False)).alias("repeated"))
    return rows.repartition("known", "conv_id").sortWithinPartitions("known", "conv_id", "numbered", "turn", "role", "text").mapInPandas(
        _repair, "conv_id long, turn long, said_role string, fault string, edit string, role string, text string")


def _report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        current = digest = None

        def row() -> tuple:
            gaps = int(last - first + 1 - different) if different else 0
            return current, gaps, *faults.values(), illegal, cost, digest.hexdigest(), audit.decode()

        for frame in frames:
            for conv_id, turn, said_role, fault, edit, role, text in frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None):
                if digest is None or conv_id != current:
                    if digest:
                        yield row()
                    current, digest, audit = conv_id, hashlib.sha256(), bytearray()
                    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
                    illegal = cost = different = 0
                    first = last = before = None
                    separator = b""
                audit += edit.encode()
                cost += COSTS[edit]
                if edit != INSERT:
                    illegal += before is not None and before + said_role[:1] not in ("su", "ua", "au")
                    before = said_role[:1]
                    if turn is not None:
                        first = turn if first is None else first
                        different += turn != last
                        last = turn
                if fault:
                    faults[fault] += 1
                    cost += UNFINISHED_COST * (fault == "truncated" and edit != DELETE)
                if edit != DELETE:
                    digest.update(separator + f"{role}:{text}".encode())
                    separator = b"\n"
        if digest:
            yield row()

    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "repaired_sha256", "audit"]
    return _frames(rows(), columns, ("conv_id",))


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired_turns``, which must come straight from there.

    ``gaps`` are missing turn numbers, ``illegal`` the neighbours of which one may
    not follow the other, ``audit`` all edits in order, and ``repaired_sha256`` the
    digest of the repaired turns as lines of role, colon and text."""
    return repaired.mapInPandas(
        _report, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, repaired_sha256 string, audit string")
