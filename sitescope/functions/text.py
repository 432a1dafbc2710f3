"""Text folding for name matching: case, diacritics and white space ignored."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Map every lower-case letter that Unicode decomposes into a base letter and marks to that letter.

    So 'ç' folds to 'c', 'ế' to 'e' and 'ά' to 'α'.
    """
    pairs = []
    for code in range(0xC0, 0x2000):
        letter = chr(code)
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and base.isalpha() and all(map(unicodedata.combining, marks)) and letter == letter.lower():
            pairs.append((letter, base))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


ACCENTED, UNACCENTED = _accent_table()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squash_space(c) -> Column:
    """Trim outer white space and make inner runs one space; empty becomes NULL."""
    squashed = F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))
    return F.when(squashed != "", squashed)


def fold(c) -> Column:
    """Lower-case, strip diacritics and squash white space, for comparisons only."""
    lowered = F.lower(_col(c))
    plain = F.regexp_replace(F.translate(lowered, ACCENTED, UNACCENTED), r"\p{M}+", "")
    return F.trim(F.regexp_replace(plain, r"(?U)\s+", " "))


def name_contains(name, keyword) -> Column:
    """True when the folded name contains the folded keyword; a NULL keyword matches any name."""
    keyword = _col(keyword)
    name = _col(name)
    return F.when(keyword.isNull(), name.isNotNull()).otherwise(F.contains(fold(name), fold(keyword)))


def is_open(status="business_status") -> Column:
    """Open unless the status says CLOSED...; a missing status counts as open."""
    status = _col(status)
    return status.isNull() | ~status.startswith("CLOSED")
