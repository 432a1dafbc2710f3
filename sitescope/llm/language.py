"""Language identification with Kneser-Ney character models.

Each language gets an interpolated Kneser-Ney model of the characters of its
words, up to ``ORDER`` characters long, a word being padded with a start and an
end mark. All languages share one table per order: a sorted array of n-gram
hashes with one column of values per language. A text takes the language with
the lowest cross-entropy per character.

The models are fitted on at most ``DOCS_PER_LANGUAGE`` labelled documents of each
language, of at most ``LONGEST_EXAMPLE`` characters, chosen by a hash of their
id; every fifth of them is left out of the models and calibrates the rejection:
a text is rejected if it has no letter, or if its cross-entropy is over
``MARGIN`` times the worst of these examples.

Defined cases: a text that is null or has no letter is ``und`` with score 0. So
is every text if no labelled example is given. Ties go to the language first in
the alphabet. Repeated rows are predicted alike. An empty table gives an empty
result. Further columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitescope.llm.words import REMEMBERED, portions

ORDER = 4
DOCS_PER_LANGUAGE = 500
LONGEST_EXAMPLE = 50_000
MARGIN = 1.5
UNKNOWN = "und"

START, END = 1, 2
#: Characters a model can tell apart, for the probability of one it never saw.
ALPHABET = 65_536
STEP = np.uint64(0x9E3779B97F4A7C15)


def letters(word: str) -> str:
    """The letters of ``word`` in lower case."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """For each character to predict: its word, its place in the word, and per order the hashes of
    the n-gram that ends there and of that n-gram's context."""
    text = "".join([chr(START) + w + chr(END) for w in words])
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams, contexts, context = [], [], np.zeros(len(codes), np.uint64)
    for _ in range(ORDER):
        gram = (context * STEP + codes + np.uint64(1)) * STEP
        gram ^= gram >> np.uint64(29)
        grams.append(gram)
        contexts.append(context)
        context = np.concatenate([np.zeros(1, np.uint64), gram[:-1]])
    predicted = place > 0
    return word[predicted], place[predicted], [g[predicted] for g in grams], [c[predicted] for c in contexts]


def kneser_ney(counts: Counter) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per order: n-gram hashes, their discounted probabilities, context hashes, their weights for the order below."""
    words = list(counts)
    word, place, grams, contexts = ngrams(words)
    times = np.fromiter(counts.values(), float, len(words))[word]
    out = []
    for n in range(1, ORDER + 1):
        weight = times.copy()
        if n < ORDER:  # how many different characters stand before it; at a word's start, how often it occurs
            longer = place >= n
            first = np.unique(grams[n][longer], return_index=True)[1]
            weight[longer] = 0
            weight[np.flatnonzero(longer)[first]] = 1
        there = place >= n - 1
        keys, at, inverse = np.unique(grams[n - 1][there], return_index=True, return_inverse=True)
        count = np.bincount(inverse, weight[there])
        held, of = np.unique(contexts[n - 1][there][at], return_inverse=True)
        once, twice = (count == 1).sum(), (count == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        total = np.bincount(of, count)
        below = np.bincount(of, np.minimum(count, discount))
        out.append((keys, np.maximum(count - discount, 0) / total[of], held, below / total))
    return out


def merged(parts: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """One sorted array of hashes for all languages, with a column of values for each."""
    keys = np.unique(np.concatenate([k for k, _ in parts]))
    values = np.full((len(keys) + 1, len(parts)), missing, np.float32)
    for column, (k, v) in enumerate(parts):
        values[np.searchsorted(keys, k), column] = v
    return keys, values


class LanguageModels:
    """Kneser-Ney models of several languages, and the cross-entropy beyond which a text is rejected."""

    def __init__(self, counts: dict[str, Counter]):
        self.languages = sorted(counts)
        models = [kneser_ney(counts[x]) for x in self.languages]
        self.orders = [(merged([(m[n][0], m[n][1]) for m in models], 0.0), merged([(m[n][2], m[n][3]) for m in models], 1.0))
                       for n in range(ORDER)] if models else []
        self.limit = np.inf

    def bits(self, words: list[str]) -> np.ndarray:
        """Bits that each word takes in each language."""
        word, place, grams, contexts = ngrams(words)
        p = np.full((len(word), len(self.languages)), 1 / ALPHABET, np.float32)
        for n, (seen, weights) in enumerate(self.orders):
            there = np.flatnonzero(place >= n)
            found = [values[np.where(keys[np.minimum(at := np.searchsorted(keys, h[there]), len(keys) - 1)] == h[there], at, -1)]
                     for (keys, values), h in ((seen, grams[n]), (weights, contexts[n]))]
            p[there] = found[0] + found[1] * p[there]
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        return np.add.reduceat(-np.log2(p), starts, axis=0)


class TextScores:
    """Cross-entropies of texts; a worker scores each word once."""

    def __init__(self, models: LanguageModels):
        self.models, self.place = models, {}
        self.table = np.zeros((0, len(models.languages) + 1), np.float32)

    def _learn(self, words: list[str]) -> None:
        new = [w for w in dict.fromkeys(words) if w not in self.place]
        if len(self.place) + len(new) > REMEMBERED:
            self.place, self.table, new = {}, self.table[:0], list(dict.fromkeys(words))
        spelled = [letters(w) for w in new]
        rows = np.zeros((len(new), self.table.shape[1]), np.float32)
        real = [i for i, w in enumerate(spelled) if w]
        if real:
            rows[real, :-1] = self.models.bits([spelled[i] for i in real])
            rows[real, -1] = [len(spelled[i]) + 1 for i in real]
        self.place.update(zip(new, range(len(self.table), len(self.table) + len(new)), strict=True))
        self.table = np.concatenate([self.table, rows])

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character in each language, and the number of characters (0: no letter)."""
        words = [(t or "").split() for t in texts]
        flat = [w for ws in words for w in ws]
        self._learn(flat)
        rows = self.table[np.fromiter(map(self.place.__getitem__, flat), np.int64, len(flat))].astype(np.float64)
        ends = np.cumsum([0, *map(len, words)])
        sums = np.concatenate([np.zeros((1, rows.shape[1])), np.cumsum(rows, axis=0)])
        sums = sums[ends[1:]] - sums[ends[:-1]]
        chars = np.rint(sums[:, -1])
        return sums[:, :-1] / np.maximum(chars, 1)[:, None], chars


def fit_languages(labelled: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> LanguageModels:
    """Models of the languages in ``labelled`` (doc_id, text, lang)."""
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.length("text") <= LONGEST_EXAMPLE))
           .select("doc_id", "lang").withColumn("place", F.row_number().over(chosen)).where(F.col("place") <= per_language))
    examples = labelled.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("lang", "place", "text").collect()
    counts: dict[str, Counter] = {}
    for row in examples:
        if row["place"] % 5 or row["place"] == per_language == 1:
            counts.setdefault(row["lang"], Counter()).update(filter(None, map(letters, row["text"].split())))
    models = LanguageModels({k: c for k, c in counts.items() if c})
    if models.languages:
        bits, chars = TextScores(models).of([r["text"] for r in examples if r["place"] % 5 == 0] or [None])
        models.limit = float(MARGIN * bits.min(axis=1).max()) if chars.any() else np.inf
    return models


def predict_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and whether the text is rejected, for each row of ``docs``."""
    held = docs.sparkSession.sparkContext.broadcast(models)

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores, names = TextScores(held.value), np.array([*held.value.languages, UNKNOWN], object)
        for batch in batches:
            for part in portions(batch):
                bits, chars = scores.of(part["text"].where(part["text"].notna(), None).tolist())
                best = bits.argmin(axis=1) if bits.shape[1] else np.full(len(part), -1)
                least = bits.min(axis=1, initial=np.inf)
                known = (chars > 0) & np.isfinite(least)
                with np.errstate(invalid="ignore"):
                    odds = np.exp2(-(bits - least[:, None]) * np.minimum(chars, 30)[:, None]).sum(axis=1)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").to_numpy(),
                    "lang_pred": np.where(known, names[best], UNKNOWN),
                    "score": np.where(known, 1 / np.maximum(odds, 1), 0.0),
                    "rejected": ~known | (least > held.value.limit),
                })

    return docs.select("doc_id", "text").mapInPandas(
        predicted, "doc_id long, lang_pred string, score double, rejected boolean")


def is_held_out(folds: int, doc_id: str = "doc_id"):
    """Whether a document is kept for testing: the remainder 2 of the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    models = fit_languages(docs.where(~is_held_out(4)))
    return predict_languages(docs, models).select(
        "doc_id", is_held_out(4).alias("held_out"), "lang_pred", "score", "rejected")
