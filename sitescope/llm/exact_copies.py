"""Exact duplicates: of equal texts, one document stays.

Texts are equal when they are identical after deleting all white space
(space, tab, line feed, vertical tab, form feed, carriage return). Each text is
reduced to its SHA-256 digest, and the digests are split by how common they are:

* A frequent-items sketch (the Misra-Gries family, Spark's ``approx_top_k``)
  names the digests that may hold a large share of all rows. Their exact sizes
  and winners are then aggregated with map-side partial sums, and that table,
  at most ``HEAVY`` rows, is broadcast: rows of a heavy group never shuffle.
* All other digests are shuffled, each group being small.

The sketch only decides which way a digest takes, never the result.

Defined cases: a null text counts as empty, and so equals every text of white
space. Of equal texts the one with most characters stays, then the smallest
``doc_id``; a null ``doc_id`` loses to any other. Rows that repeat a ``doc_id``
count as members of their groups, and all rows of the winning id are marked as
kept. An empty table gives an empty result. Further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitescope.session import cut_lineage

#: Digests taken from the sketch and broadcast with their winners.
HEAVY = 256
#: Counters of the sketch: any digest with more than about 1 in 4,000 rows is found.
COUNTERS = 8192

EXACT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
), groups AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id NULLS LAST) AS keep_id,
         count(*) OVER (PARTITION BY text_sha256) AS group_size
  FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, text_sha256 FROM groups
"""


def without_white_space(text):
    """``text`` with every white-space character deleted; null becomes empty."""
    out = F.coalesce(text, F.lit(""))
    for character in " \n\t\r\x0b\x0c":
        out = F.replace(out, F.lit(character), F.lit(""))
    return out


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256."""
    digests = cut_lineage(docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).alias("chars"),
        F.sha2(without_white_space(F.col("text")), 256).alias("text_sha256"),
    ))
    best = F.max(F.struct("chars", (-F.col("doc_id")).alias("smallest")))
    frequent = (digests.agg(F.expr(f"approx_top_k(text_sha256, {HEAVY}, {COUNTERS})").alias("items"))
                .select(F.explode("items").alias("item")).where("item.count > 1")
                .select(F.col("item.item").alias("text_sha256")))
    heavy = cut_lineage(digests.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256")
                        .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")))
    same = Window.partitionBy("text_sha256")
    light = (digests.join(F.broadcast(heavy), "text_sha256", "left_anti")
             .select("*", best.over(same).alias("best"), F.count(F.lit(1)).over(same).alias("group_size")))
    keep_id = -F.col("best.smallest")
    return (digests.join(F.broadcast(heavy), "text_sha256").unionByName(light)
            .select("doc_id", keep_id.alias("keep_id"), "group_size",
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The duplicate group of every document, and which document of it stays."""
    return mark_copies(spark.read.parquet(f"{folder}/documents.parquet"))
