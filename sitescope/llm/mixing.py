"""Mixing: how often to use each document so that domains get their target share of tokens.

A classifier fitted on labelled documents gives every document a probability for
each domain, so documents without a label, and those between two domains, count
too. Each document then gets a rate: how often it is to appear. The rates solve a
nonnegative least-squares problem: the expected tokens of each domain, summed over
all documents, should match the targets.

The solver is a projected gradient method. A step needs only one number per
domain from all documents, gathered by one aggregation with partial sums, and a
rate is a short formula of the document's probabilities and the steps so far. So
neither rates nor probabilities ever leave the executors. Steps are scaled by the
domains' overlap, which makes a handful of them enough.

The classifier sees words and runs of symbols, hashed, of at most
``EXAMPLES_PER_DOMAIN`` labelled documents of each domain.

Defined cases: a null or empty text has no tokens and keeps the rate its probabilities
give, which changes no total. A document with several labels counts by the first of
its domains in the alphabet. If fewer than two domains have examples, all documents
belong to the one there is, or to none and keep rate 1. Repeated rows get the same
rate. An empty table gives an empty result. Further columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitescope.session import cut_lineage

EXAMPLES_PER_DOMAIN = 3000
FEATURES = 1 << 14
STEPS = 25
#: Largest distance of a domain's tokens from its target at which the solver stops, as a share of all tokens.
CLOSE = 1e-4

#: Share of tokens that well written, badly written and toxic text is to have.
TARGETS = {"good": 0.97, "poor": 0.028, "toxic": 0.002}


def domain_of_labels() -> Column:
    """The domain that a row of quality and toxicity labels names."""
    return (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor"))


def domain_probabilities(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """doc_id, n_tokens and an array of probabilities in the order of ``domains``, for each row of ``docs``.

    ``labelled`` holds (doc_id, domain).
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    drawn = Window.partitionBy("domain").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = cut_lineage(labelled.where(F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
                         .join(texts.select("doc_id").distinct(), "doc_id")
                         .withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= EXAMPLES_PER_DOMAIN))
    there = sorted(r["domain"] for r in chosen.select("domain").distinct().collect())
    if len(there) < 2:
        share = F.array(*[F.lit(float(x in there)) for x in domains])
        return texts.select("doc_id", F.size(F.split(F.trim("text"), r"\s+")).cast("double").alias("n_tokens"), share.alias("p"))
    number = F.array_position(F.array(*map(F.lit, there)), F.col("domain")) - 1
    examples = texts.join(F.broadcast(chosen), "doc_id").select("text", number.cast("double").alias("label"))
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\p{L}+|\p{N}+|[^\p{L}\p{N}\s]+", gaps=False, toLowercase=False)
    model = Pipeline(stages=[
        words, HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40, standardization=True),
    ]).fit(cut_lineage(examples))
    p = vector_to_array("probability")
    return model.transform(texts).select(
        "doc_id", F.size("words").cast("double").alias("n_tokens"),
        F.array(*[p[there.index(x)] if x in there else F.lit(0.0) for x in domains]).alias("p"))


def document_rates(probable: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``probable`` (doc_id, n_tokens, p) with the rate of each document."""
    probable, size = cut_lineage(probable), len(targets)
    p = [F.col("p")[i] for i in range(size)]
    overlap = probable.agg(*[F.coalesce(F.sum(F.col("n_tokens") * a * b), F.lit(0.0)) for a in p for b in p]).first()
    overlap = np.array(overlap, float).reshape(size, size)
    tokens = float(overlap.sum())
    wanted = np.array(list(targets.values())) / sum(targets.values()) * tokens
    scale = np.linalg.pinv(overlap + np.eye(size) * 1e-9 * max(tokens, 1))
    rate, best = F.lit(1.0), (np.inf, F.lit(1.0))
    for _ in range(STEPS):
        now = probable.agg(*[F.coalesce(F.sum(F.col("n_tokens") * rate * x), F.lit(0.0)) for x in p]).first()
        off = np.array(now, float) - wanted
        best = min(best, (float(np.abs(off).max()), rate), key=lambda x: x[0])
        if best[0] <= CLOSE * tokens:
            break
        step = scale @ off
        rate = F.greatest(F.lit(0.0), rate - sum((float(u) * x for u, x in zip(step, p, strict=True)), F.lit(0.0)))
    return probable.withColumn("rate", best[1])


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """For each row of ``docs``: doc_id, n_tokens, the probability of each domain, rate, and copies.

    ``copies`` is the rate rounded up or down, by a hash of the id, so that it is
    right on average.
    """
    domains = sorted(targets)
    rates = document_rates(domain_probabilities(docs, labelled, domains), {x: targets[x] for x in domains})
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return rates.select(
        "doc_id", F.col("n_tokens").cast("long").alias("n_tokens"),
        *[F.col("p")[i].alias(f"p_{x}") for i, x in enumerate(domains)], "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document for the shares of good, poor and toxic text in ``TARGETS``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", domain_of_labels().alias("domain"))
    return mix(spark.read.parquet(f"{folder}/documents.parquet"), labels, TARGETS)
