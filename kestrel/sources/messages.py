"""Message-log helpers: one record per (topic, partition, offset)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.tables import MESSAGE_LOGS, read_table

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]


def distinct_records(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Collapse replayed copies: rows sharing (topic, partition, offset) are one record.

    Replays are identical rows, so a whole-row ``distinct`` removes them.  It
    runs as a hash aggregate with map-side combining (``dropDuplicates`` on a
    key subset would need a sort-based ``first`` of the other columns), and
    the shuffle is keyed by the record, which is unique apart from replays, so
    it spreads evenly however skewed the payloads are.  Columns not selected
    before this call (or outside ``columns``) are pruned from the scan.
    """
    if columns:
        log = log.select(*dict.fromkeys(RECORD_KEY + list(columns)))
    return log.distinct()


def union_logs(logs: list[DataFrame]) -> DataFrame:
    """Union message logs by column name, keeping every row."""
    return reduce(lambda a, b: a.unionByName(b), logs)


def read_all_logs(spark: SparkSession, folder: str) -> DataFrame:
    return union_logs([read_table(spark, folder, name) for name in MESSAGE_LOGS])
