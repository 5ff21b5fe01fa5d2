"""Filter wide rows without shuffling them.

Rows are written once with a row id. Joins and windows over a few columns select the ids to keep,
and a scan then filters the full rows against a bitmap of those ids.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.workspace import (
    COMPACT_PARQUET_OPTIONS,
    WRITE_CONF,
    IterationState,
    default_settings,
    materialize_as_parquet,
)

# Staged rows may include arbitrary source fields, so use random suffixes to avoid name collisions.
ROW, _WORD, _BITS = (
    f"_{name}_{uuid.uuid4().hex[:8]}" for name in ("row", "word", "bits")
)

# A bitmap of this many rows takes 25 MB. Larger bitmaps are joined without a broadcast hint.
MAX_BROADCAST_BITS = 200_000_000

_IS_SELECTED_EXPR = (
    f"shiftright({ROW}, 6) = {_WORD} AND getbit({_BITS}, int({ROW} & 63)) = 1"
)


class StagedRows:
    """Materializes `df` as `rows` with a `ROW` id column, replacing the previous iteration of `state` if given."""

    def __init__(self, df: DataFrame, state: IterationState | None = None):
        state = state or IterationState(
            df.sparkSession, "staged-rows", COMPACT_PARQUET_OPTIONS
        )
        with default_settings(df.sparkSession, WRITE_CONF):
            self.rows = state.advance(
                df.withColumn(ROW, F.monotonically_increasing_id())
            )
        self.count = self.rows.count()

    def pick(self, selected_ids: DataFrame) -> DataFrame:
        """Return the full rows whose `ROW` id is in `selected_ids`."""
        return self._joined(_to_bitmap(selected_ids), "left_semi").drop(ROW)

    def flag(self, output_col: str, selected_ids: DataFrame) -> None:
        """Add a boolean column to `rows` marking whether `ROW` is in `selected_ids`, which is evaluated eagerly."""
        joined = self._joined(
            materialize_as_parquet(_to_bitmap(selected_ids), "chosen-rows"), "left"
        )
        self.rows = joined.withColumn(output_col, F.col(_WORD).isNotNull()).drop(
            _WORD, _BITS
        )

    def _joined(self, bitmap: DataFrame, how: str) -> DataFrame:
        return self.rows.join(
            F.broadcast(bitmap) if self.count <= MAX_BROADCAST_BITS else bitmap,
            F.expr(_IS_SELECTED_EXPR),
            how,
        )


def _to_bitmap(selected_ids: DataFrame) -> DataFrame:
    words = selected_ids.groupBy(F.shiftright(ROW, 6).alias(_WORD))
    return words.agg(F.expr(f"bit_or(shiftleft(1L, int({ROW} & 63))) AS {_BITS}"))
