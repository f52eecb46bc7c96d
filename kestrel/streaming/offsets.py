"""Which records of a log a job has taken in, published with its results.

Files may bring records in any order, and more than once.  A job that remembers
the ranges of offsets it has committed recognises every repeated record, and
none that it has never read, however far the log has moved on.  The ranges grow
with the gaps in the log, not with its records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.offset_ranges import PARTITION, RANGES_SCHEMA, merge_ranges, ranges_of, unread
from kestrel.streaming.ledger import BatchLedger


def publish_unread(ledger: BatchLedger, batch: DataFrame, batch_id: int, stage_all: Callable[[DataFrame], None]) -> None:
    """Run ``stage_all`` on the records that no published batch holds, and publish its tables together with their offsets."""
    taken = ledger.latest("ranges", RANGES_SCHEMA, upto=batch_id)

    def stage(rows: DataFrame) -> None:
        stage_all(rows)
        ledger.stage("ranges", merge_ranges(taken.unionByName(ranges_of(rows))), batch_id)

    ledger.publish(unread(batch, taken), batch_id, stage)


def committed_offsets(ledger: BatchLedger) -> DataFrame:
    """Per partition the largest offset taken in, plus one."""
    return ledger.latest("ranges", RANGES_SCHEMA).groupBy(*PARTITION).agg(F.max("until_offset").alias("until_offset"))
