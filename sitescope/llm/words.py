"""Words of a text and their 64-bit numbers, shared by the operators that compare or count words.

A word is a run of characters other than space and the control characters
tab to carriage return; A-Z count as a-z. Both rules touch ASCII only, so they
are applied to the UTF-8 bytes, where ``bytes.lower`` and ``bytes.split`` do
exactly that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash

#: Entries a worker remembers before it starts over, so its memory stays bounded.
REMEMBERED = 400_000


class Remembered(dict):
    """``compute(key)``, remembered for up to ``limit`` keys.

    When it is full, the half that came last is forgotten: frequent keys come early.
    """

    def __init__(self, compute, limit: int = REMEMBERED):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            for old in list(self)[self.limit // 2:]:
                del self[old]
        value = self[key] = self.compute(key)
        return value


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` in order; none for a null."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_numbers() -> Remembered:
    """A lookup from a word's bytes to its 64-bit hash."""
    return Remembered(xxhash.xxh3_64_intdigest)


def numbers(words: list[bytes], lookup: Remembered) -> np.ndarray:
    """The 64-bit hashes of ``words``, in order."""
    return np.fromiter(map(lookup.__getitem__, words), dtype=np.uint64, count=len(words))


def portions(batch: pd.DataFrame, chars: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """``batch`` in slices of about ``chars`` characters of text; a longer text is one slice."""
    if len(batch):
        filled = batch["text"].str.len().fillna(0).cumsum().to_numpy(dtype=np.int64) // chars
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1), len(batch)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            yield batch.iloc[low:high]
