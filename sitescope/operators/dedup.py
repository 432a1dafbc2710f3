"""Keyed deduplication: which row of each key comes first or last.

``latest_per_key`` keeps the whole winning row, whose NULLs are never filled from
other rows. It aggregates the ``max`` of a struct led by the ordering key: a sort
aggregation, partial on the map side, so a key with a large share of the rows is
collapsed before the shuffle.

``order_number`` packs an ordering key of whole numbers into one number. Its minimum
is a hash aggregation that carries nothing but keys, for rows that are cheaper to
fetch again once the winner is known than to carry along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Bits for each part of an order number but the first.
ORDER_BITS = 20


def order_number(*parts: str) -> Column:
    """Up to three whole numbers as one that sorts like them in this order.

    All but the first must be from 0 to about a million and the first of at most
    seven digits; a row beyond that fails the job instead of being sorted wrongly.
    """
    first, *rest = (F.col(c).cast("long") for c in parts)
    fits, number = F.abs(first) < 1 << 63 - ORDER_BITS * 2, first
    for part in rest:
        fits &= part.between(0, (1 << ORDER_BITS) - 1)
        number = F.shiftleft(number, ORDER_BITS) + part
    return F.when(fits, number).otherwise(F.raise_error(F.lit(f"{', '.join(parts)} out of range")).cast("long"))


def order_parts(number: Column, *parts: str) -> list[Column]:
    """The numbers that ``order_number`` packed, under their names."""
    last = len(parts) - 1
    out = [F.shiftright(number, ORDER_BITS * (last - i)) for i in range(len(parts))]
    return [(x if i == 0 else x.bitwiseAND((1 << ORDER_BITS) - 1)).cast("int").alias(c) for i, (x, c) in enumerate(zip(out, parts, strict=True))]


def _cols(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys``: the whole row with the greatest ``order_by`` tuple.

    Later tie-breaks come from the remaining columns in order (NULL lowest),
    so the choice never depends on input order.
    """
    payload = _cols(df, [*keys, *order_by])
    best = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in payload])).alias("_best")
    out = df.groupBy(*keys).agg(best, *extra_aggs)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order_by, *payload]],
                      *[c for c in out.columns if c not in (*keys, "_best")])
