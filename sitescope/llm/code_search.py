"""Nearest neighbours by inner product, found through binary codes.

Vectors are turned by a learned rotation and cut to one bit per dimension, so
that near vectors have codes at a small Hamming distance. The codes are split
into substrings, each with its own index. If two codes differ in at most
``radius`` bits, then by the pigeonhole principle one of their substrings differs
in at most ``radius / SUBSTRINGS`` bits; the last substrings need one bit less, as
codes that differ more in all others are further apart already. Probing those values
in each index retrieves every code within the radius, and the vectors behind them are
ranked by their exact inner products. A few queries at a time are multiplied with the
vectors that any of them retrieved, which reads each vector once for all of them.

Rotation and radius are learned from at most ``SAMPLE`` vectors, drawn by a hash of
their id; all vectors are indexed. The radius is the distance within which the
nearest neighbours of the drawn vectors lie, all but one in 200; in the whole
table neighbours are only closer. To make the largest inner product the nearest
vector, each vector gets one more component that brings all to the same length.

Queries and vectors meet in blocks of bounded size. If a block has too few codes
within the radius, its vectors are all ranked.

Defined cases: vectors that are null, zero, or hold null or non-finite components
take no part, and neither do those whose length is not the most common one.
Of rows that repeat an id one counts, with the vector that sorts first. Ties go to
the smaller id. An empty table gives an empty result. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitescope.session import cut_lineage

SAMPLE = 8192
BITS = 64
SUBSTRINGS = 4
BLOCK = 1 << 16
QUERY_BLOCK = 1 << 13
#: Queries whose inner products are computed together.
TOGETHER = 16


class Codes:
    """A learned rotation to binary codes, and the radius in which neighbours lie."""

    def __init__(self, sample: np.ndarray, longest: float, nearest: int, seed: int = 0):
        self.longest = longest
        random = np.random.default_rng(seed)
        x = self.lengthened(sample)
        self.mean = x.mean(axis=0)
        # Principal directions, then alternate between the codes and the rotation that fits them best.
        axes = np.linalg.eigh((x - self.mean).T @ (x - self.mean))[1].T[::-1]
        self.axes = np.resize(axes, (BITS, axes.shape[1])).T
        y = (x - self.mean) @ self.axes
        turn = np.linalg.qr(random.normal(size=(BITS, BITS)))[0]
        for _ in range(30):
            left, _, right = np.linalg.svd(np.sign(y @ turn).T @ y)
            turn = (left @ right).T
        self.axes = self.axes @ turn
        asked = random.permutation(len(sample))[:256]
        inner = sample[asked] @ sample.T
        inner[np.arange(len(asked)), asked] = -np.inf
        best = np.argpartition(-inner, min(nearest, len(sample) - 1), axis=1)[:, :nearest]
        there, queries = self.of(sample), self.of(sample[asked], True)
        self.radius = int(np.quantile(np.bitwise_count(there[best] ^ queries[:, None]), 0.995))

    def lengthened(self, x: np.ndarray, queries: bool = False) -> np.ndarray:
        """``x`` with the component that brings every vector to the greatest length; for queries it is 0."""
        more = np.zeros(len(x)) if queries else np.sqrt(np.maximum(self.longest ** 2 - (x ** 2).sum(axis=1), 0))
        return np.column_stack([x, more])

    def of(self, x: np.ndarray, queries: bool = False) -> np.ndarray:
        """The code of each vector as an unsigned number."""
        bits = (self.lengthened(x, queries) - self.mean) @ self.axes > 0
        return np.packbits(bits, axis=1).view(np.uint64).ravel()


class MultiIndex:
    """Codes indexed by each of their substrings."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        width = BITS // SUBSTRINGS
        flips = np.arange(1 << width)
        self.shifts = np.arange(0, BITS, width, dtype=np.uint64)
        self.mask = np.uint64((1 << width) - 1)
        self.tables = []
        for place, shift in enumerate(self.shifts):
            values = (codes >> shift) & self.mask
            order = np.argsort(values, kind="stable")
            most = radius // SUBSTRINGS - (place > radius % SUBSTRINGS)
            self.tables.append((flips[np.bitwise_count(flips) <= most], order,
                                np.searchsorted(values[order], np.arange((1 << width) + 1, dtype=np.uint64))))

    def within(self, code: np.uint64) -> np.ndarray:
        """Places of all codes within the radius of ``code``."""
        seen = np.zeros(len(self.codes), bool)
        for shift, (flips, order, starts) in zip(self.shifts, self.tables, strict=True):
            probes = int((code >> shift) & self.mask) ^ flips
            low, sizes = starts[probes], starts[probes + 1] - starts[probes]
            at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            seen[order[at]] = True
        found = np.flatnonzero(seen)
        return found[np.bitwise_count(self.codes[found] ^ code) <= self.radius]


def best_of(places: np.ndarray, scores: np.ndarray, x: np.ndarray, query: np.ndarray, nearest: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``nearest`` of ``places`` in ``x`` by inner product, and the products; the first of equal ones come first.

    ``scores`` are the products up to ``slack``. Those that may be among the best are computed
    again one by one, so that equal vectors get equal products wherever they stand.
    """
    if len(places) > nearest:
        places = places[scores >= np.partition(scores, -nearest)[-nearest] - slack]
    scores = (x[places] * query).sum(axis=1)
    best = np.argsort(-scores, kind="stable")[:nearest]
    return places[best], scores[best]


def usable(vectors: DataFrame) -> DataFrame:
    """One row (vec_id, embedding) for each id whose vector can be compared."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def nearest_vectors(vectors: DataFrame, is_query, nearest: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score of the nearest vectors to each row where ``is_query`` holds."""
    spark, schema = vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
    vectors = cut_lineage(usable(vectors))
    most = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if most is None:
        return spark.createDataFrame([], schema)
    vectors = vectors.where(F.size("embedding") == most["length"])
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest, rows, asked = vectors.agg(F.sqrt(F.max(square)), F.count(F.lit(1)), F.count_if(is_query)).first()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    codes = spark.sparkContext.broadcast(Codes(np.stack(sample["embedding"]).astype(float), longest, nearest))

    def searched(there: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if there.empty or queries.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        there = there.sort_values("vec_id")
        ids, x = there["vec_id"].to_numpy(), np.stack(there["embedding"]).astype(float)
        asked = np.stack(queries["embedding"]).astype(float)
        index, own, out = MultiIndex(codes.value.of(x), codes.value.radius), queries["vec_id"].to_numpy(), []
        asked_codes, slack = codes.value.of(asked, True), 1e-12 * codes.value.longest ** 2
        for first in range(0, len(asked), TOGETHER):
            some, retrieved = range(first, min(first + TOGETHER, len(asked))), []
            for i in some:
                at = index.within(asked_codes[i])
                if len(at) <= nearest:
                    at = np.arange(len(ids))
                retrieved.append(at[ids[at] != own[i]])
            any_of = np.zeros(len(ids), bool)
            for at in retrieved:
                any_of[at] = True
            scores, row = asked[some] @ x[any_of].T, np.cumsum(any_of) - 1
            for i, at, score in zip(some, retrieved, scores, strict=True):
                best, products = best_of(at, score[row[at]], x, asked[i], nearest, slack)
                out.append((np.full(len(best), own[i]), ids[best], products))
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*out, strict=True)), strict=True)))

    blocks, query_blocks = -(-rows // BLOCK), max(1, -(-asked // QUERY_BLOCK))
    number = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    there = vectors.select("*", number(blocks, 1).alias("block")).select("*", every(query_blocks).alias("query_block"))
    queries = vectors.where(is_query).select("*", number(query_blocks, 2).alias("query_block")).select("*", every(blocks).alias("block"))
    keys = ["block", "query_block"]
    found = there.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(searched, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings to every embedding whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
