"""Best-fit packing: documents into as few training sequences of fixed length as possible.

1. Tokenise each text and close it with the end token. A document longer than a
   sequence is cut into full pieces, of which only the first may be shorter.
2. Count the pieces by length. This histogram has at most one row per possible
   length, however many documents there are, and is all that the driver sees.
3. Solve the configuration linear program over the histogram: a configuration
   is a multiset of lengths that fits in a sequence, and every length must be
   covered. The best configurations for given prices of the lengths are knapsacks,
   solved by dynamic programming. Prices also bound the number of sequences from
   below, and are corrected until the solution is close to that bound.
4. Round down to whole numbers of sequences, and fill what is left over largest
   first, each time with the longest length that still fits.
5. Give the pieces their places. A configuration used many times owns a range of
   ranks of each of its lengths, so a piece finds its sequence from its length
   and its rank. Ranks are counted inside each task and shifted by the counts of
   the tasks before it: no sort, and no length meets in one task.

Defined cases: a null or empty text is one end token. Repeated rows are packed
as often as they occur. An empty table gives an empty result. Further columns
are ignored.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitescope.llm.words import Remembered
from sitescope.session import cut_lineage

SEQUENCE_LENGTH = 2048
END = (0).to_bytes(4, "little")
#: Times that the lengths are priced anew, at most.
ROUNDS = 5
#: The linear program is solved when it needs no more than this share of sequences above its lower bound.
TOLERANCE = 0.001

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"


@cache
def encoder(path: str):
    """A function from text to its token ids as little-endian unsigned 32-bit numbers.

    The split pattern of a byte-level vocabulary always breaks where white space
    follows another character, and where a punctuation mark other than an apostrophe
    follows a letter. So a text is encoded word by word, each with the white space before
    it and mostly without the marks behind it. A worker remembers frequent words from task to task.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def ids(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    # Python takes the characters 1C to 1F for white space, which the vocabulary does not.
    words, odd = Remembered(ids), "\x1c\x1d\x1e\x1f"
    chunk = re.compile(r"""\s*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,;:!?%*)"\s])|\s*\S+|\s+""")

    def encode(text: str) -> bytes:
        return ids(text) if any(x in text for x in odd) else b"".join(map(words.__getitem__, chunk.findall(text)))

    return encode


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces of every document, each with its rank among those of its length in its task."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, seen, part = encoder(tokenizer_path), defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "") + END
                total, start, piece = len(ids) // 4, 0, 0
                size = total % length or length
                while start < total:
                    rows.append((doc, piece, start, size, crc32(ids[4 * start:4 * (start + size)]), part, seen[size]))
                    seen[size] += 1
                    start, piece, size = start + size, piece + 1, length
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in PIECES.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(pieces, PIECES)


def best_fillings(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to ``capacity`` the highest total price of lengths that fit in it, and one length of such a filling (0: none)."""
    worth = np.full(capacity + 1, -1.0)
    worth[lengths] = prices
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = worth[1:room + 1] + best[room - 1::-1][:room]
        top = int(values.argmax())
        best[room], taken[room] = (values[top], top + 1) if values[top] > best[room - 1] else (best[room - 1], taken[room - 1])
    return best, taken


def covering(lengths: np.ndarray, counts: np.ndarray, prices: np.ndarray, capacity: int) -> list[tuple[dict[int, int], float]]:
    """Configurations and how often to use each, so that every length is covered by exactly its count.

    Each round prices the lengths that are not covered yet, and uses the best configuration
    and all that are nearly as good as often as their lengths last. A round covers one
    length at least.
    """
    left, position, out = counts.astype(float), np.zeros(capacity + 1, np.int64), []
    position[lengths] = np.arange(len(lengths))
    while (live := np.flatnonzero(left)).size:
        best, taken = best_fillings(lengths[live], prices[live], capacity)
        values = prices[live] + best[capacity - lengths[live]]
        good = np.flatnonzero(values >= (1 - TOLERANCE) * values.max())
        for first in live[good[np.lexsort((-lengths[live[good]], -values[good]))]]:
            chosen, room = defaultdict(int, {int(first): 1}), capacity - int(lengths[first])
            while taken[room]:
                chosen[int(position[taken[room]])] += 1
                room -= int(taken[room])
            at, copies = np.fromiter(chosen, int), np.fromiter(chosen.values(), float)
            times = (left[at] / copies).min()
            if times > 0:
                times = np.floor(times) or times
                out.append((dict(chosen), float(times)))
                left[at] -= times * copies
                left[at[left[at] < 1e-9]] = 0
    return out


def fractional_configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int,
                              rounds: int = ROUNDS) -> list[tuple[dict[int, int], float]]:
    """Configurations and how often to use each: a solution of the linear program that covers every length.

    Prices under which no configuration is worth more than one sequence prove how few
    sequences can do. They start in proportion to the lengths. While the solution needs
    more than that by over ``TOLERANCE``, each length is priced anew by its share of the sequences it is in.
    """
    prices, solved, least, fewest = lengths / capacity, [], 0.0, np.inf
    for _ in range(rounds):
        # Among equal fillings the one with the longest pieces: short ones are easier to place later.
        found = covering(lengths, counts, prices * (1 + lengths / capacity ** 2), capacity)
        least = max(least, float(counts @ prices) / best_fillings(lengths, prices, capacity)[0][capacity])
        if (needed := sum(times for _, times in found)) < fewest:
            solved, fewest = found, needed
        if fewest <= max((1 + TOLERANCE) * least, np.ceil(least - 1e-6)):
            break
        shares = np.zeros(len(lengths))
        for chosen, times in found:
            at, copies = np.fromiter(chosen, int), np.fromiter(chosen.values(), float)
            shares[at] += times * copies * lengths[at] / (lengths[at] @ copies)
        prices = (prices + shares / counts) / 2
    return solved


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_LENGTH,
                   rounds: int = ROUNDS) -> list[tuple[list[int], int]]:
    """(lengths of one sequence, number of such sequences), together holding every piece once."""
    plan: list[tuple[list[int], int]] = []
    if capacity in histogram:
        plan.append(([capacity], histogram[capacity]))
    left = {x: n for x, n in histogram.items() if x < capacity and n}
    if not left:
        return plan
    lengths = np.array(sorted(left))
    counts = np.array([left[x] for x in lengths])
    for chosen, amount in fractional_configurations(lengths, counts, capacity, rounds):
        if times := int(amount):
            plan.append(([int(lengths[i]) for i, n in chosen.items() for _ in range(n)], times))
            for i, n in chosen.items():
                counts[i] -= n * times
    while counts.any():
        room, chosen = capacity, defaultdict(int)
        top = len(lengths)
        while top and room:
            top = min(top, int(np.searchsorted(lengths, room, "right")))
            while top and counts[top - 1] - chosen[top - 1] <= 0:
                top -= 1
            if top:
                chosen[top - 1] += 1
                room -= int(lengths[top - 1])
        chosen = {i: n for i, n in chosen.items() if n}
        times = min(int(counts[i]) // n for i, n in chosen.items())
        plan.append(([int(lengths[i]) for i, n in chosen.items() for _ in range(n)], times))
        for i, n in chosen.items():
            counts[i] -= n * times
    return plan


def places_by_length(plan: list[tuple[list[int], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: first ranks, first sequences and offsets of the ranges of pieces it is dealt in."""
    slots, ranks, sequence = defaultdict(list), defaultdict(int), 0
    for lengths, times in plan:
        offset = 0
        for x in lengths:
            slots[x].append((ranks[x], sequence, offset))
            ranks[x] += times
            offset += x
        sequence += times
    return {x: tuple(np.array(column) for column in zip(*rows, strict=True)) for x, rows in slots.items()}


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every piece of every document with the sequence it is in and its offset there."""
    pieces = cut_lineage(token_pieces(docs, tokenizer_path, length))
    by_task = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = {int(r["length"]): int(r["n"]) for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = places_by_length(plan_sequences(histogram, length))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = by_task.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = (batch["place"] + batch["shift"]).to_numpy()
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for x, at in batch.groupby("length").indices.items():
                first, base, offsets = slots[int(x)]
                slot = np.searchsorted(first, rank[at], "right") - 1
                sequence[at], offset[at] = base[slot] + rank[at] - first[slot], offsets[slot]
            yield batch.drop(columns=["part", "place", "shift"]).assign(sequence_id=sequence, offset=offset)

    return pieces.join(shifts, ["length", "part"]).select(*pieces.columns, "shift").mapInPandas(
        placed, PIECES.replace("part int, place long", "sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens.

    ``tokenizer`` is a vocabulary file of the tokenizers library; by default the
    byte-level one in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), path)
