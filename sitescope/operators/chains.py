"""Following next-page links by doubling their reach.

Archived pages form one linked list per search: the first page has no request
token, and each page may name the token of the next. If a link leads ``n`` pages
on, two links in a row lead ``2n`` pages on, so joining the links to themselves
doubles their reach, and a chain of a thousand pages is numbered after ten
doublings. Links that lead past the end of their chain drop out on the way, so
short chains cost little however many there are.

Every step is a distributed join or aggregation over keys and tokens. The driver
only learns the highest page number so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.session import cut_lineage

#: Doublings that are planned together before their result is written.
DOUBLINGS_A_STEP = 2


def follow_chains(
    links: DataFrame,
    group_keys: Sequence[str],
    token: str = "request_token",
    next_token: str = "next_token",
) -> DataFrame:
    """Number the pages reachable from each group's first page.

    ``links`` holds one row per (group, token) with the ``next_token`` it
    names (NULL or empty ends the chain); the first page has a NULL token.
    A token that no page answers to, or that leads back into the chain, ends it.
    Returns (group keys, token, page_number) for reachable pages.
    """
    keys = list(group_keys)
    # No token is empty, so the first page can go by the empty one.
    pages = cut_lineage(links.where(F.col(token).isNull() | (F.col(token) != "")).select(
        *keys, F.coalesce(token, F.lit("")).alias("page"), F.nullif(next_token, F.lit("")).alias("ahead")))
    links = pages.where("ahead is not null").join(
        pages.where("page != ''").select(*keys, F.col("page").alias("ahead")), [*keys, "ahead"], "left_semi")
    reached, n = pages.where("page = ''").select(*keys, "page", F.lit(1).alias("page_number")), 1
    while True:
        for _ in range(DOUBLINGS_A_STEP):
            both = F.array(F.struct("page", "page_number"),
                           F.struct(F.col("ahead").alias("page"), (F.col("page_number") + n).alias("page_number")))
            reached = (reached.join(links, [*keys, "page"], "left").select(*keys, F.inline(both)).where("page is not null"))
            further = links.select(*keys, F.col("page").alias("ahead"), F.col("ahead").alias("further"))
            links = links.join(further, [*keys, "ahead"]).select(*keys, "page", F.col("further").alias("ahead"))
            n *= 2
        # A page that a loop comes back to keeps its first number.
        reached = cut_lineage(reached.groupBy(*keys, "page").agg(F.min("page_number").alias("page_number")))
        if (reached.agg(F.max("page_number")).first()[0] or 0) < n:
            break  # every chain ended, or came back to itself, before its n-th page
        links = cut_lineage(links)
    return reached.select(*keys, F.nullif("page", F.lit("")).alias(token), "page_number")
