"""Running streaming queries until their input is drained."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def drain(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None] | None = None,
          output_mode: str = "append", name: str | None = None, sink: str = "noop") -> None:
    """Process everything available now, then stop.

    ``availableNow`` splits the backlog into the usual micro-batches and keeps
    the checkpoint, so running again later resumes where this run stopped.
    Without ``batch_fn`` the rows go to the built-in ``sink`` format
    (``console`` prints each batch).
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format(sink)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
