"""What happened to each key so far, as state that Spark keeps between the batches of a stream.

The state lives in the stream's checkpoint.  Other jobs read it from there, by
key, and never go through the events again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from souk.streaming.runner import run_available

CHANGES = "array<struct<seq:long,active:boolean>>"


def _remember(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    changes: set[tuple[Any, ...]] = {tuple(change) for change in state.get[0]} if state.exists else set()
    for frame in frames:
        changes.update((int(seq), bool(active)) for seq, active in zip(frame["seq"], frame["active"]))
    state.update((sorted(changes),))
    yield pd.DataFrame({"changes": [len(changes)]})


def keep_histories(changes: DataFrame, keys: Sequence[str], checkpoint: str) -> None:
    """Take all available rows of the stream ``changes(keys, seq, active)`` into the state, whatever their order."""
    counted = changes.groupBy(*keys).applyInPandasWithState(
        _remember, "changes long", f"changes {CHANGES}", "append", GroupStateTimeout.NoTimeout)
    run_available(counted, lambda batch, _: batch.write.format("noop").mode("overwrite").save(), checkpoint)


def read_histories(spark: SparkSession, keys: Sequence[str], checkpoint: str) -> DataFrame:
    """``keys`` and their ``changes``, ordered by seq; no row if nothing ever happened."""
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as error:
        if not (error.getCondition() or "").startswith("STDS_"):  # the stream had no batch yet
            raise
        return spark.createDataFrame([], ", ".join([*(f"{key} string" for key in keys), f"changes {CHANGES}"]))
    return state.select(*[F.col(f"key.{key}").alias(key) for key in keys], F.col("value.groupState.changes").alias("changes"))
