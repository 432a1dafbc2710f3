"""Grouping spelling variants: each word gets the more common word that it probably stands for.

Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z as
a-z. Two words are near if one inserted, deleted or replaced letter makes one of
the other. A word's form is its most common near word, if that is at least
``TIMES`` as common; its root is the last word that forms lead to.

Near words are found with PartEnum signatures. A word's letters, the first e apart
from the second e, are a set, seen as a binary vector. A replaced letter changes two
places of the vector, an inserted or deleted one changes one. The places are dealt
into ``PARTS`` parts, so leaving out two parts (one for an inserted letter) in every
possible way leaves at least one choice of parts in which near words agree. Each
choice, with the hash of what it leaves of the word and the length of the word, is a
signature. Words that share one are joined and their edit distance is checked. Near
words always share a signature, so none is missed.

Defined cases: a null text has no words. Repeated rows count each time. Of equally
common near words, the first in code-point order is the form. An empty table gives an
empty result. Further columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm.words import REMEMBERED
from sitescope.session import cut_lineage

LEAST_CHARS = 5
LEAST_TIMES = 3
TIMES = 2
PARTS = 5

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
ODD = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, least_chars: int = LEAST_CHARS, least_times: int = LEAST_TIMES) -> DataFrame:
    """Words of at least ``least_chars`` letters with their number n, if at least ``least_times``."""

    def rows(seen: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": np.array(list(seen), object), "n": np.fromiter(seen.values(), np.int64, len(seen))})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                seen.update(LETTERS.findall(text.encode("utf-8", "replace").lower().decode()))
                if len(seen) > REMEMBERED:
                    yield rows(seen)
                    seen.clear()
        yield rows(seen)

    return (docs.select("text").mapInPandas(counted, "word string, n long").where(F.length("word") >= least_chars)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times))


def part_hashes(words: list[str], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of ``words``, and for each part a row with the hash of the letters that fall into it."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    letters = letters[np.lexsort((letters, word))]
    place = np.arange(len(letters))
    new = np.ones(len(letters), bool)
    new[1:] = (letters[1:] != letters[:-1]) | (word[1:] != word[:-1])
    earlier = place - np.maximum.accumulate(np.where(new, place, 0))  # the same letter so far in this word
    hashed = (letters + (earlier << 21)).astype(np.uint64) * ODD
    hashed = (hashed ^ hashed >> np.uint64(29)) * ODD
    out = np.zeros((parts, len(words)), np.uint64)
    np.add.at(out, ((letters + 2 * earlier) % parts, word), hashed ^ hashed >> np.uint64(32))
    return sizes, out


def signatures(words: list[str], parts: int = PARTS) -> tuple[np.ndarray, np.ndarray]:
    """Two rows of signatures for each word. Of near words, the longer one (of equally long ones,
    either) has a signature in its first row that the other has in its second row."""
    sizes, hashes = part_hashes(words, parts)
    longer, shorter = [], []
    for left_out in (2, 1):
        for number, chosen in enumerate(combinations(range(parts), parts - left_out)):
            kept = sum((hashes[p] * np.uint64(2 * p + 3) for p in chosen), np.uint64(2 * number + left_out << 32))
            for out, size in ((longer, sizes), (shorter, sizes + (left_out == 1))):
                signature = (kept + size.astype(np.uint64)) * ODD
                out.append((signature ^ signature >> np.uint64(31)).view(np.int64))
    return np.stack(longer, axis=1), np.stack(shorter, axis=1)


def near_words(words: DataFrame) -> DataFrame:
    """For every ordered pair of near words of ``words`` (word, n): word, near, near_n."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch["word"].tolist()
            longer, shorter = signatures(words)
            yield pd.DataFrame({"word": np.array(words, object), "n": batch["n"], "longer": list(longer), "shorter": list(shorter)})

    sides = cut_lineage(words.mapInPandas(signed, "word string, n long, longer array<long>, shorter array<long>"))
    a = sides.select(F.explode("longer").alias("signature"), F.struct("word", "n").alias("a"))
    b = sides.select(F.explode("shorter").alias("signature"), F.struct("word", "n").alias("b"))
    one_way = (F.length("a.word") > F.length("b.word")) | (F.col("a.word") < F.col("b.word"))
    pairs = (a.join(b, "signature").where(one_way & (F.levenshtein("a.word", "b.word", 1) == 1))
             .select("a", "b").distinct())
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return pairs.select(both.alias("pair")).select(
        F.col("pair.a.word").alias("word"), F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to the last one: word, root.

    Each step doubles how far every word has come. Forms grow more common along the way,
    so they never lead back.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = cut_lineage(roots.join(on, "root", "left"))
        if moved.where("further is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(docs: DataFrame, least_chars: int = LEAST_CHARS, least_times: int = LEAST_TIMES,
                    times: int = TIMES) -> DataFrame:
    """The words of ``docs`` (text): word, form, root, n, n_near, form_n."""
    words = cut_lineage(count_words(docs, least_chars, least_times))
    best = (near_words(words).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))
    form_n = -F.col("best.order")
    formed = form_n >= times * F.col("n")
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(formed, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, form_n).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
