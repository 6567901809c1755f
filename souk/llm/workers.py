"""What the Python workers of Spark tasks share: models kept between tasks, and batches cut to a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

Held = TypeVar("Held")

_HELD: dict[str, object] = {}

# Bytes of text that are looked at together.
BATCH_BYTES = 1 << 20

# Rows that Spark hands to Python at a time.  Texts are long, and a batch is held on both sides.
BATCH_ROWS = 1000

# Bytes that a worker remembers results in, and characters of the longest text that it remembers one for.
REMEMBERED_BYTES, LONGEST_REMEMBERED = 1 << 26, 100


def held(key: str, make: Callable[[], Held]) -> Held:
    """What ``make`` returned for this key before, in this worker, which runs one task after the other.

    Only the latest is kept, so that idle workers stay small."""
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


class Remembered(dict):
    """What ``make`` gives for short texts that return often, in a bounded number of bytes."""

    def __init__(self, make: Callable[[str], bytes], limit: int = REMEMBERED_BYTES):
        self.make, self.limit, self.held = make, limit, 0

    def __missing__(self, text: str) -> bytes:
        value = self.make(text)
        if len(text) <= LONGEST_REMEMBERED:
            self.forget(2 * self.limit)
            self.remember(text, value)
        return value

    def remember(self, text: str, value: bytes) -> None:
        self.held += len(text) + len(value) + 200  # about what a dictionary needs for two objects
        self[text] = value

    def forget(self, limit: int | None = None) -> None:
        """Begin anew if more than the limit is held.  Called between batches, it leaves a batch what it learned."""
        if self.held > (limit or self.limit):
            self.clear()
            self.held = 0


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this block, what Spark runs hands so many rows to Python at a time: fewer if each is large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one row if that is longer."""
    for batch in batches:
        begin, size = 0, 0
        for i, value in enumerate(batch[text]):
            length = value.as_buffer().size if value.is_valid else 0
            if i > begin and size + length > limit:
                yield batch.slice(begin, i - begin)
                begin, size = i, 0
            size += length
        if begin < len(batch):
            yield batch.slice(begin)
