"""A replayable, partitioned stream connector for message logs kept as Parquet.

The external system is a folder laid out like a broker's log:
``<root>/kafka_partition=<p>/*.parquet``, each file sorted by offset.  The
reader's offsets are the next offset to read per partition, so a restarted
query resumes exactly where its checkpoint says.  Planning reads the offset
statistics in the footer of each new file, once; the rows are read by the tasks,
each task taking one bounded slice of one partition's offsets.

The folder may be a path or the address of any store that Arrow reads, such as
``hdfs://``, ``s3://`` or ``gs://``; every worker opens it by itself.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from kestrel.sources.tables import MESSAGE_SCHEMA

FORMAT = "message_folder"

# The reader runs in Python workers, which need not have this package
# installed: ship this module's code with the pickled reader instead of a
# reference to it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class OffsetSlice(InputPartition):
    def __init__(self, partition: int, start: int, end: int):
        self.partition, self.start, self.end = partition, start, end


def _open(root: str):
    """The file system that holds ``root``, and the path there."""
    from pyarrow import fs

    if root.startswith("file:/") and not root.startswith("file://"):  # as Hadoop writes local addresses
        root = root[len("file:"):]
    return fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)


def _partition_files(root: str) -> dict[int, list[str]]:
    from pyarrow import fs

    store, path = _open(root)
    out: dict[int, list[str]] = {}
    for info in store.get_file_info(fs.FileSelector(path, recursive=True)):
        folder = info.path.rsplit("/", 2)[-2]
        if info.type == fs.FileType.File and info.base_name.endswith(".parquet") and folder.startswith("kafka_partition="):
            out.setdefault(int(folder.split("=", 1)[1]), []).append(info.path)
    return out


def _end_offset(store, file: str) -> int:
    """The largest offset in a file plus one, from its footer."""
    import pyarrow.parquet as pq

    with store.open_input_file(file) as source:
        meta = pq.read_metadata(source)
    column = meta.schema.names.index("kafka_offset")
    found = [meta.row_group(i).column(column).statistics for i in range(meta.num_row_groups)]
    return max((s.max + 1 for s in found if s is not None and s.has_min_max), default=0)


class MessageFolderStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.root = options["path"]
        self.ends: dict[str, int] = {}  # of the files seen so far
        self.slice_size = int(options.get("maxOffsetsPerSlice", "100000"))

    def initialOffset(self) -> dict:
        return {str(p): 0 for p in _partition_files(self.root)}

    def latestOffset(self) -> dict:
        store, _ = _open(self.root)
        files = _partition_files(self.root)
        for file in (f for fs in files.values() for f in fs if f not in self.ends):
            self.ends[file] = _end_offset(store, file)
        return {str(p): max(self.ends[f] for f in fs) for p, fs in files.items()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        slices = []
        for key, stop in end.items():
            lo = int(start.get(key, 0))
            while lo < int(stop):
                hi = min(int(stop), lo + self.slice_size)
                slices.append(OffsetSlice(int(key), lo, hi))
                lo = hi
        return slices

    def read(self, partition: OffsetSlice):
        """Yield the slice as Arrow record batches in the message schema."""
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        store, path = _open(self.root)
        data = ds.dataset(f"{path.rstrip('/')}/kafka_partition={partition.partition}", format="parquet", filesystem=store)
        flt = (ds.field("kafka_offset") >= partition.start) & (ds.field("kafka_offset") < partition.end)
        ts_type = pa.timestamp("us", tz="UTC")
        for batch in data.to_batches(filter=flt, columns=["topic", "kafka_offset", "kafka_ts", "key", "value"]):
            ts = batch.column("kafka_ts")
            ts = ts.cast(pa.timestamp("us")) if ts.type.tz is None else ts
            ts = pc.assume_timezone(ts, "UTC") if ts.type.tz is None else ts.cast(ts_type)
            yield pa.RecordBatch.from_arrays(
                [batch.column("topic"), pa.array([partition.partition] * batch.num_rows, pa.int32()),
                 batch.column("kafka_offset").cast(pa.int64()), ts, batch.column("key"), batch.column("value")],
                names=["topic", "kafka_partition", "kafka_offset", "kafka_ts", "key", "value"])

    def commit(self, end: dict) -> None:
        pass


class MessageFolderSource(DataSource):
    """``spark.readStream.format("message_folder").load(root)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return MESSAGE_SCHEMA

    def streamReader(self, schema):
        return MessageFolderStreamReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(MessageFolderSource)


def publish_log(log: DataFrame, root: str) -> None:
    """Lay a message log out as the connector's folder: one sub-folder per partition,
    files sorted by offset.  Tasks write their own rows, so no partition is
    gathered into one task."""
    (log.sortWithinPartitions("kafka_partition", "kafka_offset")
     .write.mode("overwrite").partitionBy("kafka_partition").parquet(root))


def read_message_stream(spark: SparkSession, root: str, max_offsets_per_slice: int = 100_000) -> DataFrame:
    register(spark)
    return (spark.readStream.format(FORMAT).option("maxOffsetsPerSlice", str(max_offsets_per_slice))
            .load(root))
