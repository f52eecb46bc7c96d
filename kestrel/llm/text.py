"""Text helpers shared by the corpus operators: byte-level word splitting, row keys, samples, stored steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import new_job_dir

# A-Z become a-z; every other byte stays.  UTF-8 bytes of non-ASCII characters are all above 0x7F.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# As LOWER, and every ASCII byte that is neither a letter nor a digit becomes a space.
WORD_BYTES = bytes(b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else 32 for b in LOWER)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, as UTF-8; null has none."""
    return text.encode().translate(WORD_BYTES).split() if text else []


def spaced_words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs between ASCII white space, as UTF-8; null has none."""
    return text.encode().translate(LOWER).split() if text else []


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds`` (a null id: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def sample_per_class(df: DataFrame, label: str, key: str, rows_per_class: int, weight: str | None = None) -> DataFrame:
    """About ``rows_per_class`` rows of every value of ``label``, chosen by a hash of ``key``.

    ``weight`` names a column to add: how many rows each chosen one stands for.
    The choice is repeatable and needs no shuffle of the rows; only one count
    per class reaches the driver.
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    keep, stands_for = F.lit(False), F.lit(1.0)
    for value, n in counts.items():
        chosen = max(1, int(min(1.0, rows_per_class / n) * 1_000_000))
        keep = keep | ((F.col(label) == F.lit(value)) & (F.pmod(F.xxhash64(key), F.lit(1_000_000)) < chosen))
        stands_for = F.when(F.col(label) == F.lit(value), 1_000_000 / chosen).otherwise(stands_for)
    return df.where(keep).withColumn(weight, stands_for) if weight else df.where(keep)


def stored(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared folder and read it back.

    Later steps then neither repeat the work above nor depend on the executors that did it.
    """
    path = new_job_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
