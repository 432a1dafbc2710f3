"""Repeated lines: a long line found in many documents stays in one of them.

A line's key is the line without white space at its ends, A-Z as a-z. Keys of
at least ``min_chars`` characters found in at least ``min_docs`` documents lose
all their lines, except in the largest ``doc_id`` that holds them.

Known lines are kept as levelled sorted runs, like a log-structured table.
``LineRuns.add`` takes one batch of documents: its line keys are merge-joined
with the runs, keys that no run holds enter with the document they stay in, and
keys that are known add only to the count. Each batch writes one run, sorted by
key. When a level holds ``FAN_OUT`` runs, they are merged into one run of the
next level, so a key is rewritten once per level and not once per batch. A run
is a written Parquet table in the session's shared folder, so a lost executor
loses none.

Defined cases: a null or empty text is one empty line. Rows that repeat a
``doc_id`` count as one document, and each row loses its lines. Rows with a null
``doc_id`` are never counted and keep their lines. An empty table gives an empty
result. Further columns are ignored. Keys are told apart by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.session import cut_lineage, fresh_output_dir

WHITE = " \t\n\r\x0b\x0c"
#: Runs of one level that are merged into one of the next.
FAN_OUT = 3
#: Batches a whole table is taken in.
BATCHES = 4

REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), common AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
  SELECT keyed.*, keeper IS NOT NULL AND doc_id <> keeper AS dropped FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def line_key(line: str, min_chars: int) -> bytes | None:
    """The 16-byte hash of a line's key, or None if the key is too short to count."""
    key = line.strip(WHITE)
    return xxhash.xxh3_128_digest(key.encode("utf-8", "replace").lower()) if len(key) >= min_chars else None


def keys_of_documents(docs: DataFrame, min_chars: int) -> DataFrame:
    """(key, doc_id) once for each long line key of a document."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(key, doc) for doc, text in zip(batch["doc_id"], batch["text"], strict=True) if text
                     for key in {line_key(line, min_chars) for line in text.split("\n")} if key]
            yield pd.DataFrame(found, columns=["key", "doc_id"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(keys, "key binary, doc_id long")


class LineRuns:
    """Levelled sorted runs of line keys: key, number of documents, the document it stays in."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.written = spark, folder, 0
        self.levels: list[list[str]] = [[]]

    def _write(self, rows: DataFrame) -> str:
        path = f"{self.folder}/run-{self.written:05d}"
        self.written += 1
        rows.sortWithinPartitions("key").write.parquet(path)
        return path

    def known(self, paths: list[str] | None = None) -> DataFrame:
        """One row for each key of the given runs, or of all."""
        paths = [p for level in self.levels for p in level] if paths is None else paths
        if not paths:
            return self.spark.createDataFrame([], "key binary, docs long, keeper long")
        return self.spark.read.schema("key binary, docs long, keeper long").parquet(*paths).groupBy("key").agg(
            F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def add(self, lines: DataFrame) -> None:
        """Take in one batch of (key, doc_id); a document must be in one batch only."""
        batch = (lines.groupBy("key", "doc_id").agg(F.lit(1).alias("one")).groupBy("key")
                 .agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper")))
        if any(self.levels):
            before = self.known().select("key", F.col("keeper").alias("stays"))
            # Batches come from the largest ids to the smallest, so a known key already has its document.
            batch = batch.join(before, "key", "left").select(
                "key", "docs", F.when(F.col("stays").isNull(), F.col("keeper")).alias("keeper"))
        self.levels[0].append(self._write(batch))
        for level, runs in enumerate(self.levels):
            if len(runs) < FAN_OUT:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(self.known(runs)))
            self.levels[level] = []


def common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = BATCHES) -> DataFrame:
    """(doc_id, keys): the line keys that a document loses."""
    spark = docs.sparkSession
    lines = cut_lineage(keys_of_documents(docs, min_chars))
    ends = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    bounds = [None, *sorted(set(ends)), None]
    runs = LineRuns(spark, fresh_output_dir(spark, "line-runs"))
    for low, high in reversed(list(zip(bounds, bounds[1:], strict=False))):
        inside = [F.col("doc_id") > low] * (low is not None) + [F.col("doc_id") <= high] * (high is not None)
        runs.add(lines.where(reduce(lambda a, b: a & b, inside, F.lit(True))))
    lost = runs.known().where(F.col("docs") >= min_docs).drop("docs")
    return (lines.join(lost, "key").where("doc_id <> keeper")
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_lines, n_dropped and the text that is left."""

    def cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, keys in zip(batch["doc_id"], batch["text"], batch["keys"], strict=True):
                lines = (text or "").split("\n")
                lost = set(map(bytes, keys)) if keys is not None else ()
                kept = [x for x in lines if line_key(x, min_chars) not in lost] if lost else lines
                rows.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
            out = pd.DataFrame(rows, columns=["doc_id", "n_lines", "n_dropped", "text"])
            yield out.astype({"doc_id": "Int64"})

    joined = docs.select("doc_id", "text").join(common_lines(docs, min_chars, min_docs), "doc_id", "left")
    return joined.mapInPandas(cleaned, "doc_id long, n_lines long, n_dropped long, text string")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to repetition, and the digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
