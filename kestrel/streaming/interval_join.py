"""Joins of two streams on nearness in time, with state that follows the event time.

Rows that a record on time can still match form the state: a small table per
stream that every batch replaces, so that rows leave it once the watermark, the
event time that both streams have reached, is further away than the join looks.
All rows also go to a history cut by day.  Only records behind the watermark look
there, and only at the time around them, so that no pair is lost however late or
disordered the records come.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.streaming.ledger import BatchLedger

DAY = 86_400_000_000
_WATERMARK_SCHEMA = T.StructType([T.StructField(n, T.LongType()) for n in ("left_top", "right_top", "horizon")])


@dataclass(frozen=True)
class Side:
    """One stream of a join: its columns and which of them holds the event time."""

    name: str
    schema: T.StructType
    time: str

    def at(self):
        return F.unix_micros(self.time)


class IntervalJoin:
    """``match(left, right)`` joins rows whose times lie at most ``reach`` seconds apart; this class finds the rows to give it."""

    def __init__(self, ledger: BatchLedger, left: Side, right: Side, reach: int, match: Callable[[DataFrame, DataFrame], DataFrame]):
        self.ledger, self.left, self.right, self.reach, self.match = ledger, left, right, reach * 1_000_000, match

    def stage(self, table: str, left: DataFrame, right: DataFrame, batch_id: int) -> None:
        """Stage as ``table`` every pair that the batch completes, and the state for the next one."""
        left, right = left.persist(), right.persist()
        try:
            marks = self.ledger.latest("watermark", _WATERMARK_SCHEMA, upto=batch_id).collect()
            left_top, right_top, horizon = marks[0] if marks else (None, None, None)
            left_low, left_high = self._span(self.left, left)
            right_low, right_high = self._span(self.right, right)
            old_left = self._before(self.left, right_low, horizon, batch_id)
            old_right = self._before(self.right, left_low, horizon, batch_id)
            pairs = self.match(left, right.unionByName(old_right)).unionByName(self.match(old_left, right))
            self.ledger.stage(table, pairs, batch_id)

            tops = [max((t for t in side if t is not None), default=None) for side in ((left_top, left_high), (right_top, right_high))]
            if None not in tops:
                horizon = max(min(tops) - self.reach, horizon if horizon is not None else min(tops) - self.reach)
            for side, rows in ((self.left, left), (self.right, right)):
                state = self.ledger.latest(f"{side.name}_state", side.schema, upto=batch_id).unionByName(rows)
                self.ledger.stage(f"{side.name}_state", state if horizon is None else state.where(side.at() >= horizon), batch_id)
                self.ledger.stage(f"{side.name}_history", rows.withColumn("day", self._day(side)), batch_id, ["day"])
            self.ledger.stage("watermark", left.sparkSession.createDataFrame([(*tops, horizon)], _WATERMARK_SCHEMA), batch_id)
        finally:
            left.unpersist()
            right.unpersist()

    @staticmethod
    def _span(side: Side, rows: DataFrame) -> tuple[int | None, int | None]:
        return tuple(rows.agg(F.min(side.at()), F.max(side.at())).first())

    @staticmethod
    def _day(side: Side):
        return F.floor(side.at() / DAY).cast("int")

    def _before(self, side: Side, low: int | None, horizon: int | None, batch_id: int) -> DataFrame:
        """Rows of earlier batches that new rows of the other stream, the oldest of them from ``low``, may match."""
        state = self.ledger.latest(f"{side.name}_state", side.schema, upto=batch_id)
        if low is None or horizon is None or low - self.reach >= horizon:
            return state
        dated = T.StructType([*side.schema.fields, T.StructField("day", T.IntegerType())])
        history = self.ledger.read(f"{side.name}_history", dated, upto=batch_id)
        late = history.where(F.col("day").between((low - self.reach) // DAY, horizon // DAY) & (side.at() >= low - self.reach) & (side.at() < horizon))
        return state.unionByName(late.drop("day"))
