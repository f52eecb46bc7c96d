"""Reading the click log through the custom message-folder connector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import new_job_dir
from kestrel.sources.message_folder import publish_log, read_message_stream
from kestrel.sources.messages import distinct_records
from kestrel.sources.tables import MESSAGE_SCHEMA, read_table
from kestrel.streaming.ledger import BatchLedger
from kestrel.streaming.offsets import publish_unread
from kestrel.streaming.runner import drain


def custom_stream_source(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Publish the click log into a message folder and consume it through the custom connector.

    The records read are committed with their offsets per batch; the
    result is every record received, each once.
    """
    work = work or new_job_dir(spark, "custom_source")
    root = f"{work}/log"
    publish_log(distinct_records(read_table(spark, folder, "click_log")), root)
    stream = read_message_stream(spark, root)
    ledger = BatchLedger(spark, f"{work}/tables", f"{work}/checkpoint")

    drain(stream, f"{work}/checkpoint",
          lambda b, i: publish_unread(ledger, b, i, lambda rows: ledger.stage("records", rows, i)))
    return ledger.read("records", MESSAGE_SCHEMA)
