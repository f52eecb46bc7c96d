"""Running totals, kept in the published tables of a streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.streaming.ledger import BatchLedger
from kestrel.streaming.offsets import publish_unread
from kestrel.streaming.runner import drain


def keep_totals(stream: DataFrame, ledger: BatchLedger, checkpoint: str, count: Callable[[DataFrame], DataFrame], schema: T.StructType) -> None:
    """Add ``count(new records)`` of every batch to the totals so far.

    ``schema`` names the key and then the sum.  Each batch publishes all totals as
    ``totals`` and those that it changed as ``changes``.
    """
    key, total = schema.fieldNames()

    def stage_all(rows: DataFrame, batch_id: int) -> None:
        new = count(rows).persist()
        try:
            both = ledger.latest("totals", schema, upto=batch_id).unionByName(new)
            ledger.stage("totals", both.groupBy(key).agg(F.sum(total).alias(total)), batch_id)
            old = ledger.latest("totals", schema, upto=batch_id).join(new, key, "left_semi")
            ledger.stage("changes", old.unionByName(new).groupBy(key).agg(F.sum(total).alias(total)), batch_id)
        finally:
            new.unpersist()

    drain(stream, checkpoint, lambda b, i: publish_unread(ledger, b, i, lambda rows: stage_all(rows, i)))
