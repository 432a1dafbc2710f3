"""Drawing documents that resemble a target collection, by importance resampling.

Features of a text are all runs of one to ``LONGEST_RUN`` consecutive words, each
counted in one of ``BUCKETS`` buckets by its CRC-32. A bucket's gain is the
log-ratio of its share in the target texts and in all documents, a document's
weight the mean gain of its features. Gumbel noise, fixed by the document's id,
is added to the weight, so that taking the highest scores draws documents without
replacement with probabilities that follow their weights.

No run of words is ever hashed by itself. The words, joined by single spaces, are
scanned once, which leaves the CRC of every prefix that ends a word. CRC-32 is
linear over GF(2): moving the CRC of the prefix before a run past the run's bytes
and taking it away from the CRC of the prefix after the run leaves the run's CRC.

A word is a run of digits, letters a-z and characters beyond ASCII, after A-Z
became a-z.

Defined cases: a text without words, null included, has no features and weight 0.
Documents under ``LEAST_WORDS`` words are scored but never drawn, and don't count
for the number drawn. Ties go to the smaller ``doc_id``, a null one first, and
repeated rows are drawn one by one. Without target texts every bucket has its gain
from the documents alone. An empty table gives an empty result. Further columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitescope.llm.words import portions
from sitescope.session import cut_lineage

LONGEST_RUN = 2
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT_DRAWN = 25
SEED = 7

#: What each byte becomes: a-z, 0-9 and bytes of characters beyond ASCII stay, all others part words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: The CRC-32 polynomial, lowest power first.
POLYNOMIAL = 0xEDB88320


@cache
def moved_by(power: int) -> np.ndarray:
    """What 2^``power`` zero bytes make of a CRC: a row for each of its four bytes, to be looked up and added."""
    values = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    if power:
        return moved(moved(values, power - 1), power - 1)
    for _ in range(8):
        values = (values >> 1) ^ np.where(values & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    return values


def moved(crcs: np.ndarray, power: int) -> np.ndarray:
    """``crcs`` moved past 2^``power`` bytes."""
    table = moved_by(power)
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


def past(crcs: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Each of ``crcs`` moved past its own number of bytes."""
    out = crcs.copy()
    for power in range(int(n_bytes.max(initial=0)).bit_length()):
        there = np.flatnonzero(n_bytes >> power & 1)
        out[there] = moved(out[there], power)
    return out


def run_crcs(texts: list[bytes | None], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; then for every run of up to ``longest`` words, its text's place and its CRC-32."""
    words = [(t or b"").translate(WORD_BYTES).split() for t in texts]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    flat = [w for ws in words for w in ws]
    text = np.repeat(np.arange(len(texts)), n_words)
    # The texts follow one another in a single scan, every word with the space before it.
    after = np.fromiter(accumulate(flat, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(flat) + 1)
    ends = np.cumsum([0, *(len(w) + 1 for w in flat)])
    space = np.uint32(crc32(b" "))
    before = moved(after[:-1], 0) ^ space
    of, crcs = [], []
    for n in range(1, longest + 1):
        first = np.flatnonzero(text[:len(flat) - n + 1] == text[n - 1:]) if len(flat) >= n else np.zeros(0, np.int64)
        of.append(text[first])
        crcs.append(after[first + n] ^ past(before[first], ends[first + n] - ends[first] - 1))
    return n_words, np.concatenate(of), np.concatenate(crcs)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """How often each bucket occurs in all of ``texts`` (text): bucket, n."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in portions(batch):
                total += np.bincount(run_crcs(part["text"].tolist(), longest)[2] % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    return (texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(counted, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """The gain of each bucket in thousandths: the log of its share in ``target`` over that in ``docs``."""
    counts = np.zeros((2, buckets), np.int64)
    for row, texts in enumerate((docs, target)):
        for r in bucket_counts(texts, longest, buckets).collect():  # one row for each bucket at most
            counts[row, r["bucket"]] = r["n"]
    all_s, all_t = (float(x) + buckets for x in counts.sum(axis=1))
    return np.array([floor(1000 * log((t + 1) * all_s / ((s + 1) * all_t))) for s, t in counts.T.tolist()], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_words, n_features and weight of each row of ``docs``."""
    held = docs.sparkSession.sparkContext.broadcast(gains)

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in portions(batch):
                n_words, of, crcs = run_crcs(part["text"].tolist(), longest)
                n = np.bincount(of, minlength=len(part))
                gain = np.bincount(of, held.value[crcs % len(held.value)], len(part)).astype(np.int64)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_words": n_words, "n_features": n,
                                    "weight": gain // np.maximum(n, 1)})

    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInPandas(weighed, "doc_id string, n_words long, n_features long, weight long")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)))


def ranked(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their ``place`` (from 1) in the given order, and their number as ``rows``.

    They are dealt out by ranges of the order, so each task numbers its own range
    and only the sizes of the ranges are put together.
    """
    dealt = cut_lineage(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    sizes = dealt.groupBy("range").agg(F.count(F.lit(1)).alias("size")).select(
        "range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("rows"))
    return (dealt.join(F.broadcast(sizes), "range")
            .withColumn("place", F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order)))
            .drop("range", "before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT_DRAWN, longest: int = LONGEST_RUN,
             buckets: int = BUCKETS, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of ``docs`` (doc_id, text) so that they resemble ``target`` (text).

    Returns doc_id, n_features, weight, score, rank (null if not drawn) and n_words for every row.
    """
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((number.cast("double") + 0.5) / 2.0**32)))
    scored = cut_lineage(weigh(docs, bucket_gains(docs, target, longest, buckets), longest).withColumn("score", F.col("weight") + noise))
    long_enough = F.col("n_words") >= least_words
    drawn = F.col("place") <= F.floor(F.col("rows") * percent / 100)
    candidates = ranked(scored.where(long_enough), F.desc("score"), F.asc("doc_id")).withColumn("rank", F.when(drawn, F.col("place")))
    others = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank", "n_words"]
    return candidates.select(columns).unionByName(others.select(columns))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the ``documents``, drawn so that they resemble the ``benchmark`` texts."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
