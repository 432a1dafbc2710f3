"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) and works on all that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.llm.exact_copies import mark_copies
from sitescope.llm.jaccard_join import near_copies
from sitescope.llm.language import fit_languages, predict_languages
from sitescope.llm.mixing import TARGETS, domain_of_labels, mix
from sitescope.llm.packing import pack
from sitescope.session import cut_lineage, fresh_output_dir


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``; a null id counts as a value."""
    wanted = ids.select(F.col("doc_id").alias("wanted")).distinct()
    return docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language, and set ``lang`` to the predicted one."""
    models = fit_languages(docs)
    predicted = (predict_languages(docs, models).where("not rejected").groupBy(F.col("doc_id").alias("id"))
                 .agg(F.min("lang_pred").alias("predicted")))
    return docs.join(predicted, F.col("doc_id").eqNullSafe(F.col("id"))).withColumn("lang", F.col("predicted")).select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep one document, and of its repeated rows one."""
    kept = cut_lineage(mark_copies(docs).where("kept").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")))
    return only(docs, kept.where("rows = 1")).unionByName(
        only(docs, kept.where("rows > 1")).dropDuplicates(["doc_id", "text"]))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar texts, keep the document with the smallest id."""
    return only(docs, near_copies(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until good, poor and toxic text have their target shares.

    A document that is more likely good than not always stays.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", domain_of_labels().alias("domain"))
    copies = F.greatest("copies", (F.col("p_good") > 0.5).cast("int"))
    rates = mix(docs, labels, TARGETS).groupBy(F.col("doc_id").alias("id")).agg(F.max(copies).alias("times")).where("times > 0")
    return (docs.join(rates, F.col("doc_id").eqNullSafe(F.col("id")))
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), "times")).alias("copy")).drop("copy"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in sequences of at most 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("known language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``, each written as Parquet for the next one."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), fresh_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
