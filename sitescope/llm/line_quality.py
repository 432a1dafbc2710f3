"""Document quality from a linear-chain conditional random field over the lines of a text.

The field labels every line good or bad. A line is described by which kinds of
characters follow one another in it, by its length and its repetitions, and by the
same figures of the lines before and after it; the field adds what one line's label
says about the next. Forward-backward gives each line's probability of being good,
and their mean, weighted by the lines' lengths, is the quality of the text. A final
logistic step, fitted on examples that the field has not seen, turns it into the
probability that the text's label is 1.

The field is fitted on about ``EXAMPLES`` labelled documents, chosen by a hash of
their id, whose lines all take the label of their document; of a longer one,
``EXAMPLE_LINES`` consecutive lines are used. Scoring reads whole texts.

Defined cases: a null text is one empty line, and so is an empty text; both are
scored by what the examples say of empty lines. Repeated rows get equal scores.
Labels other than 0 and 1 are ignored; without labels of both kinds every score is
the share of good examples, or a half without any. An empty table gives an empty
result. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.llm.words import portions

EXAMPLES = 6_000
EXAMPLE_LINES = 64
#: Scores from here on count as good.
GOOD = 0.3
STEPS = 300

#: Kinds of bytes: white space, a-z, A-Z, 0-9, marks of prose, other signs, characters beyond ASCII.
KINDS = 7
KIND = np.array([0 if b <= 32 else 1 if 97 <= b <= 122 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57
                 else 4 if chr(b) in ".,;:'\"?!()-" else 5 if b < 128 else 6 for b in range(256)], np.int64)
#: Of a line: pairs of kinds, length, share of distinct words, share of words like the one before,
#: whether the line occurred before, and a constant.
FIGURES = KINDS * KINDS + 5


def describe(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of lines of each text; then each line's length in bytes (at least 1) and its figures."""
    lines = [(t or b"").split(b"\n") for t in texts]
    counts = np.fromiter(map(len, lines), np.int64, len(lines))
    flat = [line for ls in lines for line in ls]
    sizes = np.fromiter(map(len, flat), np.int64, len(flat))
    kinds = KIND[np.frombuffer(b" ".join(flat) + b" ", np.uint8)]  # each line ends with a space
    of = np.repeat(np.arange(len(flat)) * KINDS * KINDS, sizes + 1)
    pairs = np.bincount(of + KINDS * np.concatenate([[0], kinds[:-1]]) + kinds, minlength=len(flat) * KINDS * KINDS)
    figures = np.ones((len(flat), FIGURES), np.float32)
    figures[:, :KINDS * KINDS] = np.sqrt(pairs.reshape(len(flat), -1) / (sizes + 1)[:, None])
    figures[:, -5] = np.log1p(sizes) / 8
    at = 0
    for ls in lines:
        before = set()
        for line in ls:
            words = line.split()
            figures[at, -4] = len(set(words)) / len(words) if words else 1
            figures[at, -3] = sum(map(eq, words, words[1:])) / len(words) if words else 0
            figures[at, -2] = bool(words) and line in before
            before.add(line)
            at += 1
    return counts, np.maximum(sizes, 1), figures


def with_neighbours(counts: np.ndarray, figures: np.ndarray) -> np.ndarray:
    """``figures`` of each line, then those of the line before and after it in its text; zeros beyond the ends."""
    none, ends = np.zeros((1, figures.shape[1]), np.float32), np.cumsum(counts)
    before, after = np.concatenate([none, figures[:-1]]), np.concatenate([figures[1:], none])
    before[ends - counts] = 0
    after[ends - 1] = 0
    return np.concatenate([figures, before, after], axis=1)


def label_odds(counts: np.ndarray, evidence: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``evidence`` is each line's log-odds of being good by itself, ``follows[a, b]`` the weight of
    label b after label a. Returns each line's probability of being good, and for each line but the
    first of a text the probabilities of the four label pairs (zeros for first lines).
    """
    starts = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    starts, longest = starts[order], int(counts.max(initial=0))
    active = np.searchsorted(-counts[order], -np.arange(longest), side="left")  # texts with more lines than this
    step = np.exp(follows - follows.max())
    good = 0.5 * (1 + np.tanh(evidence / 2))
    own = np.stack([1 - good, good], axis=1)
    forward, backward, pairs = np.empty_like(own), np.ones_like(own), np.zeros((len(own), 2, 2))
    for at in range(longest):
        rows = starts[:active[at]] + at
        now = own[rows] * (forward[rows - 1] @ step if at else 1)
        forward[rows] = now / now.sum(axis=1, keepdims=True)
    for at in range(longest - 1, 0, -1):
        rows = starts[:active[at]] + at
        ahead = own[rows] * backward[rows]
        joint = forward[rows - 1][:, :, None] * step * ahead[:, None, :]
        pairs[rows] = joint / joint.sum(axis=(1, 2), keepdims=True)
        now = ahead @ step.T
        backward[rows - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def log_odds(p: np.ndarray) -> np.ndarray:
    """The log-odds of ``p``, kept finite."""
    p = np.clip(p, 1e-9, 1 - 1e-9)
    return np.log(p / (1 - p))


def climb(gradient, start: np.ndarray, steps: int = STEPS, rate: float = 0.1) -> np.ndarray:
    """Follow ``gradient`` upwards with Adam's step sizes (Kingma and Ba, 2015)."""
    x, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = x + rate * (1 - t / (steps + 1)) * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return x


@dataclass
class LineField:
    """The weights of the field and of the final logistic step."""

    figures: np.ndarray = field(default_factory=lambda: np.zeros(3 * FIGURES))
    follows: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 0.0
    shift: float = 0.0

    def quality(self, counts: np.ndarray, sizes: np.ndarray, figures: np.ndarray) -> np.ndarray:
        """The mean probability of each text's lines to be good, weighted by their lengths."""
        good, _ = label_odds(counts, with_neighbours(counts, figures) @ self.figures, self.follows)
        text = np.repeat(np.arange(len(counts)), counts)
        return np.bincount(text, good * sizes, len(counts)) / np.bincount(text, sizes, len(counts))

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """The probability of label 1 for each text."""
        return 1 / (1 + np.exp(-self.slope * log_odds(self.quality(*describe(texts))) - self.shift))


def fit_field(labels: np.ndarray, counts: np.ndarray, sizes: np.ndarray, figures: np.ndarray) -> LineField:
    """Fit the field on four fifths of the texts and the logistic step on the others."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels.tolist())) < 2:
        return LineField(shift=float(log_odds(share)))
    last = np.arange(len(labels)) % 5 == 4
    chosen = np.repeat(~last, counts)
    n, x = counts[~last], with_neighbours(counts, figures)[chosen].astype(float)
    y = np.repeat(labels[~last], n)
    first = np.zeros(len(y), bool)
    first[np.cumsum(n) - n] = True
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[~first], y[~first]), 1)

    def gradient(weights: np.ndarray) -> np.ndarray:
        good, pairs = label_odds(n, x @ weights[:-4], weights[-4:].reshape(2, 2))
        return (np.concatenate([x.T @ (y - good), (seen - pairs.sum(axis=0)).ravel()]) - weights) / len(y)

    weights = climb(gradient, np.zeros(x.shape[1] + 4))
    out = LineField(weights[:-4], weights[-4:].reshape(2, 2))
    odds, of = log_odds(out.quality(counts, sizes, figures)), last if len(set(labels[last].tolist())) == 2 else ~last

    def step(w: np.ndarray) -> np.ndarray:
        miss = labels[of] - 1 / (1 + np.exp(-w[0] * odds[of] - w[1]))
        return np.array([miss @ odds[of], miss.sum()]) / of.sum() - 1e-3 * w

    out.slope, out.shift = map(float, climb(step, np.array([0.5, log_odds(share)])))
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> LineField:
    """Learn from about ``examples`` of the ``docs`` (doc_id, text) that have a quality in ``labels``."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    share = min(1.0, examples / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(1_000_000 * share))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, quality, text in zip(batch["doc_id"], batch["quality"], batch["text"], strict=True):
                lines = (text or b"").split(b"\n")
                at = doc_id * 7919 % max(1, len(lines) - EXAMPLE_LINES + 1)
                _, sizes, figures = describe([b"\n".join(lines[at:at + EXAMPLE_LINES])])
                yield pd.DataFrame({"doc_id": [doc_id], "quality": [quality], "sizes": [sizes], "figures": [figures.ravel()]})

    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(drawn, "doc_id").select("doc_id", "quality", "text")
            .mapInPandas(described, "doc_id long, quality long, sizes array<long>, figures array<float>").toPandas()
            .drop_duplicates("doc_id").sort_values("doc_id"))
    if rows.empty:
        return LineField()
    return fit_field(rows["quality"].to_numpy(np.int64), rows["sizes"].map(len).to_numpy(np.int64), np.concatenate(rows["sizes"].to_list()),
                     np.concatenate(rows["figures"].to_list()).reshape(-1, FIGURES))


def score_quality(docs: DataFrame, model: LineField) -> DataFrame:
    """doc_id and score, the probability of label 1, for each row of ``docs`` (doc_id, text)."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in portions(batch):
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "score": held.value.score(part["text"].tolist())})

    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInPandas(scored, "doc_id long, score double"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_quality(docs.where(~held_out), labels)
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
