"""Exactly-once publication of micro-batch results on a shared file system.

``foreachBatch`` may run a batch again after a failure, and Parquet has no
transactional merge.  So every output of a batch is written to its own folder
``<root>/<table>/commit=<run>-<batch>`` (overwriting any half-written attempt),
and only then is a marker ``<root>/_commits/<seq>-<run>-<batch>`` created.
Readers see only batches with a marker, and a batch whose marker exists is
skipped when it is delivered again.  All tables of a batch, offsets included,
therefore become visible together or not at all.

``run`` is the id of the streaming query, kept in its checkpoint: a restart
from the checkpoint continues the same run, while a query started on a new
checkpoint (after losing the old one) is a new run whose batch numbers start
again without clashing with published ones.  ``seq`` orders commits across
runs.  This assumes one writer per ledger root.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
BASES = "_bases"


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str, checkpoint: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = checkpoint
        self._run: str | None = None
        self._known: list[tuple[int, str]] | None = None
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        commits = self._Path(f"{self.root}/{COMMITS}")
        self._fs = commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(commits)

    # -- identity ---------------------------------------------------------

    def run_id(self) -> str:
        """The streaming query id stored in the checkpoint (or a fixed name without one)."""
        if self._run is None:
            run = "run"
            if self.checkpoint:
                meta = self._Path(f"{self.checkpoint}/metadata")
                if self._fs.exists(meta):
                    stream = self._fs.open(meta)
                    try:
                        text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                    finally:
                        stream.close()
                    run = json.loads(text.splitlines()[0])["id"].replace("-", "")
            self._run = run
        return self._run

    def _name(self, batch_id: int) -> str:
        return f"{self.run_id()}-{batch_id}"

    def _markers(self) -> list[tuple[int, str]]:
        """(seq, commit name) of every published batch, in publication order.

        The folder is listed once per ledger object; with one writer, later
        commits are known because this object made them.
        """
        if self._known is None:
            out = []
            for s in self._fs.listStatus(self._Path(f"{self.root}/{COMMITS}")):
                seq, _, name = s.getPath().getName().partition("-")
                if seq.isdigit() and name:
                    out.append((int(seq), name))
            self._known = sorted(out)
        return list(self._known)

    # -- writing ----------------------------------------------------------

    def is_committed(self, batch_id: int) -> bool:
        name = self._name(batch_id)
        return any(n == name for _, n in self._markers())

    def stage(self, table: str, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        """Write one batch's rows of ``table``; invisible until :meth:`commit`."""
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{table}/commit={self._name(batch_id)}")

    def publish(self, batch: DataFrame, batch_id: int, stage_all) -> None:
        """Run ``stage_all(rows)`` for a micro-batch and publish what it staged.

        A batch already published is skipped.  The batch is cached first, so
        the stateful plan behind it runs once however many tables are staged
        from it, and an empty batch (a watermark-only trigger) publishes nothing.
        """
        if self.is_committed(batch_id):
            return
        rows = batch.persist()
        try:
            if rows.isEmpty():
                return
            stage_all(rows)
            self.commit(batch_id)
        finally:
            rows.unpersist()

    def commit(self, batch_id: int) -> None:
        """Publish every table staged for ``batch_id`` at once."""
        markers = self._markers()
        seq = max(int(time.time() * 1000), (markers[-1][0] + 1) if markers else 0)
        self._fs.create(self._Path(f"{self.root}/{COMMITS}/{seq:015d}-{self._name(batch_id)}"), True).close()
        self._known.append((seq, self._name(batch_id)))

    # -- reading ----------------------------------------------------------

    def _base(self, table: str) -> tuple[int, str] | None:
        """The newest compacted base of ``table``: (last seq it covers, commit name)."""
        folder = self._Path(f"{self.root}/{BASES}/{table}")
        if not self._fs.exists(folder):
            return None
        seqs = [int(s.getPath().getName()) for s in self._fs.listStatus(folder) if s.getPath().getName().isdigit()]
        return (max(seqs), f"base-{max(seqs)}") if seqs else None

    def _visible(self, table: str, upto: int | None) -> list[tuple[int, str]]:
        run = self.run_id() if upto is not None else None
        base = self._base(table)
        out = [base] if base else []
        for seq, name in self._markers():
            if base and seq <= base[0]:
                continue
            r, _, b = name.rpartition("-")
            if upto is not None and r == run and int(b) >= upto:
                continue
            if self._fs.exists(self._Path(f"{self.root}/{table}/commit={name}")):
                out.append((seq, name))
        return out

    def read(self, table: str, schema: T.StructType, upto: int | None = None, with_batch: bool = False) -> DataFrame:
        """Rows of ``table`` from published batches.

        ``upto`` leaves out this run's batches from ``upto`` on (what was
        published before that batch).  ``with_batch`` adds ``batch_id``, the
        publication order of each row's batch.
        """
        out = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())]) if with_batch else schema
        visible = self._visible(table, upto)
        if not visible:
            return self.spark.createDataFrame([], out)
        path = f"{self.root}/{table}"
        full = T.StructType(list(schema.fields) + [T.StructField("commit", T.StringType())])
        df = self.spark.read.schema(full).option("basePath", path).parquet(path)
        df = df.where(F.col("commit").isin([n for _, n in visible]))
        if with_batch:
            order = F.create_map(*[x for seq, n in visible for x in (F.lit(n), F.lit(seq))])
            df = df.withColumn("batch_id", order[F.col("commit")])
        return df.select(*out.fieldNames())

    def compact(self, table: str, schema: T.StructType, merge, partition_by: list[str] | None = None) -> None:
        """Fold every published batch of ``table`` into one base with ``merge``.

        ``merge`` turns the rows of all published batches into the equivalent
        merged rows (sum deltas, keep the latest record, ...).  The base is
        written first and then recorded with a marker naming the last batch it
        covers, so readers switch to it atomically and read only the batches
        published after it.  Run it while the stream is stopped; batches
        published later are read on top of the base.  ``partition_by`` must
        match how the batches stage the table.
        """
        visible = self._visible(table, None)
        if not visible:
            return
        covered = max(seq for seq, _ in visible)
        merged = merge(self.read(table, schema)).select(*schema.fieldNames())
        writer = merged.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{table}/commit=base-{covered}")
        folder = f"{self.root}/{BASES}/{table}"
        self._fs.mkdirs(self._Path(folder))
        self._fs.create(self._Path(f"{folder}/{covered}"), True).close()

    def latest(self, table: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
        """Rows of the newest published batch that staged ``table`` (for full snapshots); ``upto`` as in :meth:`read`."""
        visible = self._visible(table, upto)
        if not visible:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/commit={visible[-1][1]}")
