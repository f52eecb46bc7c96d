"""Token counts of whole texts, by a two-tier lookup in the scan tasks.

Tier one is a broadcast table of the token lengths of frequent pre-tokens, whose
size is a parameter.  Tier two is each worker's own cache, filled by encoding what
tier one misses.  Pre-tokens are never shuffled.  The frequent ones are learned
from a bounded sample of documents; they decide how fast a text is counted, never
its count.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.pretokens import PretokenEncoder, read_vocabulary, units_of, worker_encoder
from kestrel.llm.text import read_documents

SAMPLE_TASKS = 8


def frequent_pretokens(docs: DataFrame, rows: int = 20_000, sample_docs: int = 4_000) -> list[str]:
    """About the ``rows`` most frequent pre-tokens in a sample of about ``sample_docs`` documents.

    The sampled texts are counted in SAMPLE_TASKS tasks; each sends its ``rows``
    heaviest counts to the driver, which adds them up.
    """
    def run(batches):
        counts: Counter[str] = Counter()
        for b in batches:
            for text in b["text"]:
                counts.update(units_of(text) or ())
        if top := counts.most_common(rows):
            yield pd.DataFrame({"unit": [u for u, _ in top], "n": [n for _, n in top]})

    share = min(1.0, sample_docs / max(1, docs.count()))
    total: Counter[str] = Counter()
    for r in docs.select("text").sample(share, seed=1).repartition(SAMPLE_TASKS).mapInPandas(run, "unit string, n long").collect():
        total[r["unit"]] += r["n"]
    return [u for u, _ in total.most_common(rows)]


def count_tokens(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row; null and empty texts have none, repeated rows repeat."""
    encoder = PretokenEncoder(vocabulary)
    frequent = set(frequent_pretokens(docs))
    encoder.learn(frequent)
    table = docs.sparkSession.sparkContext.broadcast({u: len(encoder.known[u]) // 4 for u in frequent})

    def run(batches):
        own, lengths = worker_encoder(vocabulary), table.value

        def length(unit: str) -> int:
            n = lengths.get(unit)
            return len(own.known[unit]) // 4 if n is None else n

        for b in batches:
            texts = list(b["text"])
            counts = []
            for at in range(0, len(texts), 500):
                split = [units_of(t) for t in texts[at:at + 500]]
                own.learn(set(chain.from_iterable(u for u in split if u)), lengths)
                counts += [len(own.encode(t)) // 4 if u is None else sum(map(length, u)) for t, u in zip(texts[at:at + 500], split, strict=True)]
            yield pd.DataFrame({"doc_id": b["doc_id"], "n_bytes": b["n_bytes"], "n_tokens": counts})

    rows = docs.select(F.col("doc_id").cast("string"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInPandas(run, "doc_id string, n_bytes long, n_tokens long").withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def token_count_report(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than a training sequence."""
    found = count_tokens(read_documents(spark, folder), read_vocabulary())
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
