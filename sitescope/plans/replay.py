"""Replaying archived nearby-search responses into competitor and workshop tables.

The collectors request a first page per search term, follow next-page tokens,
flatten each result and keep the first row per place. With the responses
archived as rows of ``response_pages`` the same work is one lazy plan:

1. compact: per page key (area, dataset, search, request token) keep the
   latest fetch (ties: greatest body), a partial aggregation;
2. parse: decode each body once into a variant;
3. follow: rebuild each search's chain from its first page (links that
   double their reach) and number the pages;
4. explode: one row per non-NULL result element, keeping its position;
5. keep the first hit per (area, place) in the order search, page, position:
   a hash aggregation of positions, after which the winners' fields are read
   from their pages;
6. tag it with its search term.

``scope`` columns (for example a fetch day) partition the whole replay, so the
same plan answers "what did each day's searches return".
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitescope.functions import pages as P
from sitescope.functions.geo import valid_site
from sitescope.functions.text import is_open
from sitescope.operators.chains import follow_chains
from sitescope.operators.dedup import latest_per_key, order_number, order_parts
from sitescope.session import cut_lineage, fresh_output_dir
from sitescope.sources.raw_csv import write_csv
from sitescope.sources.tables import Inputs

PAGE_KEY = ["area_id", "dataset", "search_ord", "request_token"]
SEARCH_KEY = ["area_id", "dataset", "search_ord"]
HIT_ORDER = ["search_ord", "page_number", "pos"]
PLACE_FIELDS = ["place_id", "name", "address", "rating", "user_ratings_total",
                "business_status", "latitude", "longitude"]
TAG_NAMES = {"competitors": "keyword_used", "workshops": "business_type"}


def compact_pages(pages: DataFrame, scope: Sequence[str] = (), counts: bool = False) -> DataFrame:
    """One row per page key: the latest fetch, ties broken by the greatest body (NULL lowest).

    With ``counts``, also ``copies`` (rows with the key) and ``fetches``
    (distinct fetch times).
    """
    extra = []
    if counts:
        extra = [F.count(F.lit(1)).alias("copies"), F.countDistinct("fetched_at").alias("fetches")]
    cols = [*scope, *PAGE_KEY, "body", "fetched_at"]
    return latest_per_key(pages.select(*cols), [*scope, *PAGE_KEY], ["fetched_at"], extra)


def parse_bodies(pages: DataFrame, with_corrupt: bool = True) -> DataFrame:
    """Decode ``body`` into status, next_page_token, results (array of variants),
    ``has_token`` and ``is_object``; the body text itself is dropped.

    ``with_corrupt`` adds ``is_corrupt``, for which the types of every field of every
    result are looked up.
    """
    v, obj = F.col("_v"), F.col("is_object")
    parsed = (
        P.with_object(pages, "_v")
        .withColumn("is_object", v.isNotNull())
        .withColumn("status", P.string_at(v, "$.status"))
        .withColumn("next_page_token", P.string_at(v, "$.next_page_token"))
        .withColumn("has_token", obj & F.coalesce(P.json_type(v, "$.next_page_token") != "VOID", F.lit(False)))
        .withColumn("results", F.try_variant_get(v, "$.results", "array<variant>"))
        .drop("_v", "body")
    )
    if not with_corrupt:
        return parsed
    mistyped = F.exists(F.transform("results", P.field_types), lambda t: F.coalesce(P.types_mistyped(t), F.lit(False)))
    return parsed.withColumn("is_corrupt", ~obj | F.coalesce(mistyped, F.lit(False)))


def parsed_pages(pages: DataFrame, scope: Sequence[str] = (), with_corrupt: bool = False) -> DataFrame:
    """The winning row of each page key of the raw archive rows ``pages``, parsed and written once."""
    return cut_lineage(parse_bodies(compact_pages(pages, scope), with_corrupt))


def page_numbers(parsed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Page keys reachable from each search's first page, with ``page_number``."""
    links = parsed.select(*scope, *PAGE_KEY, F.col("next_page_token").alias("next_token"))
    return follow_chains(links, [*scope, *SEARCH_KEY])


def join_pages(pages: DataFrame, more: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Join both on the page key, where a NULL request token (a first page) equals itself."""
    keys = [*scope, *PAGE_KEY]
    right = more.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys))
    return pages.join(right, same).drop(*[f"_k_{k}" for k in keys])


def reachable_pages(pages: DataFrame, scope: Sequence[str] = (), with_corrupt: bool = False) -> DataFrame:
    """Parsed pages reachable from each search's first page, with ``page_number``.

    ``pages`` are raw archive rows. The result keeps the parsed columns of the
    winning row of each page key.
    """
    parsed = parsed_pages(pages, scope, with_corrupt)
    return join_pages(parsed, page_numbers(parsed, scope), scope)


def located_ids(parsed: DataFrame, numbers: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Where each result of the reachable pages stands and its place_id, without its other fields."""
    hits = parsed.select(*scope, *PAGE_KEY, F.posexplode("results").alias("pos", "_e")).where(
        ~P.element_is_null(F.col("_e")))
    return join_pages(hits.select(*scope, *PAGE_KEY, "pos", P.string_at(F.col("_e"), "$.place_id").alias("place_id")), numbers, scope)


def fetch_hits(parsed: DataFrame, numbers: DataFrame, wanted: DataFrame, carry: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """The place fields of the results that ``wanted`` names by search, page_number and pos.

    ``wanted`` is gathered by page first (a page has few results), so each page is read
    once, and only the fields of wanted results are extracted. The columns ``carry`` of
    ``wanted`` are kept.
    """
    page = [*scope, *SEARCH_KEY, "page_number"]
    by_page = wanted.groupBy(*page).agg(F.collect_list(F.struct("pos", *carry)).alias("_wanted")).join(numbers, page)
    found = join_pages(parsed.select(*scope, *PAGE_KEY, "results"), by_page, scope).select(
        *page, "results", F.explode("_wanted").alias("_w"))
    fetched = found.select(*page, "_w.*", F.get("results", F.col("_w.pos")).alias("_e"))
    return fetched.select(*page, "pos", *carry, *P.hit_fields(F.col("_e")))


def page_hits(reached: DataFrame, scope: Sequence[str] = (), with_fields: bool = True,
              numbered: bool = False) -> DataFrame:
    """One row per non-NULL result element of each page, with ``pos`` (0-based) and the
    eight place fields (only ``place_id`` without ``with_fields``).

    With ``numbered`` also ``hit_no``: the element's 1-based rank among the
    page's non-NULL elements. Without it the array is exploded directly and
    NULL elements are filtered afterwards, which keeps the whole step in
    generated code.
    """
    keys = [*scope, *SEARCH_KEY, "page_number"]
    if numbered:
        indexed = F.filter(
            F.transform(F.col("results"), lambda x, i: F.struct(i.alias("pos"), x.alias("e"))),
            lambda h: ~P.element_is_null(h["e"]),
        )
        exploded = reached.select(*keys, F.posexplode(indexed).alias("_n", "_h")).select(
            *keys, F.col("_h.pos").alias("pos"), (F.col("_n") + 1).alias("hit_no"), F.col("_h.e").alias("_e"))
        extra = ["hit_no"]
    else:
        exploded = reached.select(*keys, F.posexplode("results").alias("pos", "_e")).where(
            ~P.element_is_null(F.col("_e")))
        extra = []
    e = F.col("_e")
    fields = P.hit_fields(e) if with_fields else [P.string_at(e, "$.place_id").alias("place_id")]
    return exploded.select(*keys, "pos", *extra, *fields)


def search_tags(searches: DataFrame) -> DataFrame:
    """(dataset, search_ord, tag): the keyword for competitors, the place type for workshops."""
    tag = F.when(F.col("dataset") == "competitors", F.col("keyword")).when(
        F.col("dataset") == "workshops", F.col("place_type"))
    return searches.select("dataset", "search_ord", tag.alias("tag")).dropDuplicates(["dataset", "search_ord"])


def tag_hits(hits: DataFrame, searches: DataFrame) -> DataFrame:
    """Label hits with their search term (NULL when the search is unknown).

    No broadcast hint: the search list is a small scan, which Spark broadcasts
    by its size estimate, and a large one would be shuffled instead.
    """
    return hits.join(search_tags(searches), ["dataset", "search_ord"], "left")


def replay(pages: DataFrame, searches: DataFrame, datasets: Sequence[str] | None = None,
           scope: Sequence[str] = ()) -> DataFrame:
    """The whole first hit of every place per area and dataset, where it was found, and its ``hits``.

    Which hit comes first is decided on ids and positions alone; then the winners are fetched.
    """
    if datasets is not None:
        pages = pages.where(F.col("dataset").isin(list(datasets)))
    parsed = parsed_pages(pages, scope)
    numbers = page_numbers(parsed, scope)
    firsts = located_ids(parsed, numbers, scope).groupBy(*scope, "area_id", "dataset", "place_id").agg(
        F.min(order_number(*HIT_ORDER)).alias("_first"), F.count(F.lit(1)).alias("hits"))
    firsts = firsts.select("*", *order_parts(F.col("_first"), *HIT_ORDER))
    return tag_hits(fetch_hits(parsed, numbers, firsts, ["hits"], scope), searches)


def collect(pages: DataFrame, searches: DataFrame, dataset: str) -> DataFrame:
    """The collectors' table for one dataset: tag column named as the collector names it."""
    firsts = replay(pages, searches, [dataset])
    return firsts.select("area_id", F.col("tag").alias(TAG_NAMES[dataset]), *PLACE_FIELDS)


def collect_and_save(spark: SparkSession, base_dir: str, dataset: str, out_dir: str | None = None) -> DataFrame:
    """Replay one dataset, save it as CSV with a header (replacing earlier output), return its rows."""
    t = Inputs(spark, base_dir)
    rows = cut_lineage(collect(t.response_pages, t.searches, dataset))
    write_csv(rows, out_dir or fresh_output_dir(spark, dataset))
    return rows


def collect_competitors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Competitors table replayed from the archive: first hit of each place per site, saved as CSV."""
    return collect_and_save(spark, base_dir, "competitors", out_dir)


def collect_workshops(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Workshops table replayed from the archive: first hit of each place per site, saved as CSV."""
    return collect_and_save(spark, base_dir, "workshops", out_dir)


def search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nearby-search request per site and search term, as the collectors build it.

    ``location`` is "lat,lng" with each number in plain decimal notation, the
    shortest form that reads back as the same double.
    """
    t = Inputs(spark, base_dir)
    terms = t.searches.select("dataset", "search_ord", "keyword", "place_type")
    location = F.concat_ws(",", plain_decimal(F.col("latitude")), plain_decimal(F.col("longitude")))
    return t.study_areas.crossJoin(terms).select(
        "area_id", "dataset", "search_ord", location.alias("location"), "radius", "place_type", "keyword"
    )


def plain_decimal(x) -> F.Column:
    """Shortest round-trip text of a double without exponent (``1.0E-4`` becomes ``0.0001``)."""
    shortest = x.cast("string")
    sign = F.regexp_extract(shortest, "^-?", 0)
    digits = F.regexp_replace(F.regexp_extract(shortest, r"^-?([\d.]+)E", 1), r"\.0$|\.", "")
    exponent = F.regexp_extract(shortest, r"E(-?\d+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), "0")
    rest = F.substring(whole, exponent + 2, F.length(whole))
    large = F.concat(F.substring(whole, F.lit(1), exponent + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(shortest.contains("E"), F.concat(sign, F.when(exponent < 0, small).otherwise(large))).otherwise(shortest)


def parse_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every archived row decoded: status, token, result count and corruption flag."""
    t = Inputs(spark, base_dir)
    return parse_bodies(t.response_pages).select(
        *PAGE_KEY, "fetched_at", "status", "next_page_token",
        F.size("results").alias("n_results"), "is_corrupt",
    )


def follow_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each search's reachable pages, numbered from the first page along the chain."""
    t = Inputs(spark, base_dir)
    reached = reachable_pages(t.response_pages)
    return reached.select(*SEARCH_KEY, "page_number", "request_token", "fetched_at")


def explode_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per non-NULL result element of every reachable page, with its position."""
    t = Inputs(spark, base_dir)
    hits = page_hits(reachable_pages(t.response_pages), with_fields=False)
    return hits.select(*SEARCH_KEY, "page_number", "pos", "place_id")


def project_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hit flattened into the eight place fields."""
    t = Inputs(spark, base_dir)
    hits = page_hits(reachable_pages(t.response_pages))
    return hits.select(*SEARCH_KEY, "page_number", "pos", *PLACE_FIELDS)


def tag_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hit labelled with the search term that found it."""
    t = Inputs(spark, base_dir)
    hits = tag_hits(page_hits(reachable_pages(t.response_pages), with_fields=False), t.searches)
    return hits.select(*SEARCH_KEY, "page_number", "pos", "place_id", "tag")


def union_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """All hits of both datasets with duplicates kept and a collection sequence number.

    ``seq`` numbers hits per (area, dataset) in the order search, page,
    position. It is the page's offset (a running sum of hits over the few
    reachable pages of that area and dataset) plus the hit's rank in its page,
    so no window ever sorts the hits themselves.
    """
    t = Inputs(spark, base_dir)
    reached = reachable_pages(t.response_pages)
    hits_in_page = F.size(F.filter(F.col("results"), lambda e: ~P.element_is_null(e)))
    w = (Window.partitionBy("area_id", "dataset").orderBy("search_ord", "page_number")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = reached.select(
        *SEARCH_KEY, "page_number",
        F.coalesce(F.sum(F.coalesce(hits_in_page, F.lit(0))).over(w), F.lit(0)).cast("bigint").alias("offset"),
    )
    hits = tag_hits(page_hits(reached, with_fields=False, numbered=True), t.searches)
    return hits.join(offsets, [*SEARCH_KEY, "page_number"]).select(
        "area_id", "dataset", (F.col("offset") + F.col("hit_no")).alias("seq"),
        "search_ord", "page_number", "pos", "place_id", "tag",
    )


def dedup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """First hit of each place per site and dataset, where it was found and how often."""
    t = Inputs(spark, base_dir)
    firsts = replay(t.response_pages, t.searches)
    return firsts.select(
        "area_id", "dataset", "place_id",
        F.col("search_ord").alias("first_search_ord"), F.col("page_number").alias("first_page"),
        F.col("pos").alias("first_pos"), "name", "hits",
    )


def count_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the competitors and workshops tables per site (0 when none)."""
    t = Inputs(spark, base_dir)
    counts = replay(t.response_pages, t.searches).groupBy("area_id", "dataset").agg(F.count(F.lit(1)).alias("n"))
    grid = t.study_areas.select(
        "area_id", F.explode(F.array(F.lit("competitors"), F.lit("workshops"))).alias("dataset")
    )
    return grid.join(counts, ["area_id", "dataset"], "left").select(
        "area_id", "dataset", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def page_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reachable page: number, result count, token presence, status, corruption."""
    t = Inputs(spark, base_dir)
    reached = reachable_pages(t.response_pages, with_corrupt=True)
    return reached.select(
        *SEARCH_KEY, "page_number",
        F.coalesce(F.size("results"), F.lit(0)).alias("n_results"),
        "has_token",
        "status", "is_corrupt",
    )


def preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` collected places of each dataset in collection order.

    ``row_number() <= n`` plans a per-partition group limit before the shuffle,
    so each task sends at most ``n`` rows per dataset.
    """
    t = Inputs(spark, base_dir)
    firsts = replay(t.response_pages, t.searches)
    w = Window.partitionBy("dataset").orderBy("area_id", *HIT_ORDER)
    return (
        firsts.withColumn("row_no", F.row_number().over(w))
        .where(F.col("row_no") <= n)
        .select("dataset", "row_no", "area_id", "place_id", "name", "rating", "business_status")
    )


def keyword_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each competitor search adds per site: pages, hits and places no earlier term found."""
    t = Inputs(spark, base_dir)
    reached = reachable_pages(t.response_pages.where(F.col("dataset") == "competitors"))
    per_page = reached.select(
        "area_id", "search_ord",
        F.coalesce(F.size(F.filter("results", lambda e: ~P.element_is_null(e))), F.lit(0)).alias("n_hits"),
    )
    pages = per_page.groupBy("area_id", "search_ord").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("n_hits").cast("bigint").alias("hits"))
    hits = page_hits(reached, with_fields=False).where(F.col("place_id").isNotNull())
    firsts = hits.groupBy("area_id", "place_id").agg(F.min("search_ord").alias("search_ord"))
    new = firsts.groupBy("area_id", "search_ord").agg(F.count(F.lit(1)).alias("new_places"))
    kw = (t.searches.where(F.col("dataset") == "competitors")
          .select("search_ord", "keyword").dropDuplicates(["search_ord"]))
    return (
        pages.join(new, ["area_id", "search_ord"], "left").join(kw, "search_ord", "left")
        .select("area_id", "search_ord", "keyword", "pages", "hits",
                F.coalesce("new_places", F.lit(0)).cast("bigint").alias("new_places"))
    )


def keyword_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site, competitor places found by two different search terms.

    Pairs are formed within one place's set of searches, which is bounded by
    the fixed number of search terms.
    """
    t = Inputs(spark, base_dir)
    reached = reachable_pages(t.response_pages.where(F.col("dataset") == "competitors"))
    found = (page_hits(reached, with_fields=False).where(F.col("place_id").isNotNull())
             .select("area_id", "place_id", "search_ord").distinct())
    a, b = found.alias("a"), found.alias("b")
    pairs = a.join(b, (F.col("a.area_id") == F.col("b.area_id")) & (F.col("a.place_id") == F.col("b.place_id"))
                   & (F.col("a.search_ord") < F.col("b.search_ord")))
    return pairs.groupBy(F.col("a.area_id").alias("area_id"), F.col("a.search_ord").alias("ord_a"),
                         F.col("b.search_ord").alias("ord_b")).agg(F.count(F.lit(1)).alias("shared"))


def status_label() -> F.Column:
    """Status text, CORRUPT for NULL or non-object bodies, MISSING for objects without one."""
    return (F.when(~F.col("is_object"), F.lit("CORRUPT"))
            .when(F.col("status").isNull(), F.lit("MISSING")).otherwise(F.col("status")))


def status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reachable pages and affected sites by dataset and response status."""
    t = Inputs(spark, base_dir)
    reached = reachable_pages(t.response_pages)
    return reached.groupBy("dataset", status_label().alias("status")).agg(
        F.count(F.lit(1)).alias("pages"), F.countDistinct("area_id").alias("areas"))


def failed_page() -> F.Column:
    """A page without a JSON object, or with a status other than OK and ZERO_RESULTS."""
    return ~F.col("is_object") | F.col("status").isNull() | ~F.col("status").isin("OK", "ZERO_RESULTS")


def chain_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and search: rows, page keys, first page, reachable pages, orphans, loops, failures."""
    return chain_integrity_of(Inputs(spark, base_dir).response_pages)


def chain_integrity_of(raw: DataFrame) -> DataFrame:
    """Chain integrity of every (area, dataset, search) present in the raw archive rows."""
    keys = compact_pages(raw, counts=True).groupBy(*SEARCH_KEY).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("page_keys"),
        F.max(F.col("request_token").isNull()).alias("has_first_page"),
    )
    reached = reachable_pages(raw)
    reach = reached.groupBy(*SEARCH_KEY).agg(
        F.count(F.lit(1)).alias("reachable"),
        F.max(failed_page()).alias("failed"),
    )
    # A loop is a token naming a page that is already in the chain: its target
    # was reached at the same or an earlier level. A token naming the next page
    # (reached one level later) is the normal link.
    nxt = reached.select(*SEARCH_KEY, F.nullif("next_page_token", F.lit("")).alias("request_token"),
                         F.col("page_number").alias("_from")).where(F.col("request_token").isNotNull())
    back = (nxt.join(reached.select(*SEARCH_KEY, "request_token", F.col("page_number").alias("_to")),
                     [*SEARCH_KEY, "request_token"])
            .where(F.col("_to") <= F.col("_from"))
            .select(*SEARCH_KEY).distinct().withColumn("loops", F.lit(True)))
    return (
        keys.join(reach, SEARCH_KEY, "left").join(back, SEARCH_KEY, "left")
        .select(
            *SEARCH_KEY, "rows", "page_keys", "has_first_page",
            F.coalesce("reachable", F.lit(0)).cast("bigint").alias("reachable"),
            (F.col("page_keys") - F.coalesce("reachable", F.lit(0))).cast("bigint").alias("orphans"),
            F.coalesce("loops", F.lit(False)).alias("loops"),
            F.coalesce("failed", F.lit(False)).alias("failed"),
        )
    )


def recollection_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches of valid sites that must be requested again, and the first page that is missing or failed."""
    t = Inputs(spark, base_dir)
    page = [*SEARCH_KEY, "request_token"]
    reached = cut_lineage(reachable_pages(t.response_pages).select(
        *page, "page_number", failed_page().alias("failed"), F.nullif("next_page_token", F.lit("")).alias("ahead")))
    missing = (reached.where("ahead is not null").select(*SEARCH_KEY, F.col("ahead").alias("request_token"), (F.col("page_number") + 1).alias("page_number"))
               .join(reached, page, "left_anti").select(*SEARCH_KEY, "page_number", F.lit("missing").alias("reason")))
    bad = reached.where("failed").select(*SEARCH_KEY, "page_number", F.lit("failed").alias("reason")).unionByName(missing)
    first_bad = bad.groupBy(*SEARCH_KEY).agg(F.min(F.struct("page_number", "reason")).alias("_b"))
    due = t.study_areas.where(valid_site()).select("area_id").crossJoin(t.searches.select("dataset", "search_ord").distinct())
    searched = reached.where("page_number = 1").select(*SEARCH_KEY, F.lit(True).alias("_searched"))
    return (due.join(first_bad, SEARCH_KEY, "left").join(searched, SEARCH_KEY, "left")
            .where("_b is not null or _searched is null")
            .select(*SEARCH_KEY, F.coalesce("_b.reason", F.lit("missing")).alias("reason"),
                    F.coalesce("_b.page_number", F.lit(1)).alias("page_number")))


def competitor_trend_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique competitors each site's searches returned per UTC day of fetching."""
    t = Inputs(spark, base_dir)
    pages = (t.response_pages.where(F.col("dataset") == "competitors")
             .withColumn("day", F.to_date(F.to_utc_timestamp("fetched_at", spark.conf.get("spark.sql.session.timeZone")))))
    days = pages.where(F.col("request_token").isNull()).select("area_id", "day").distinct()
    firsts = replay(pages, t.searches, scope=["day"]).where(F.col("place_id").isNotNull())
    counts = firsts.groupBy("area_id", "day").agg(
        F.count(F.lit(1)).alias("competitors"),
        F.count_if(is_open()).alias("open_competitors"),
    )
    return days.join(counts, ["area_id", "day"], "left").select(
        "area_id", "day",
        F.coalesce("competitors", F.lit(0)).cast("bigint").alias("competitors"),
        F.coalesce("open_competitors", F.lit(0)).cast("bigint").alias("open_competitors"),
    )


ARCHIVE_COLUMNS = [*PAGE_KEY, "body", "fetched_at", "copies", "fetches"]


def compact_archive(rows: DataFrame) -> DataFrame:
    """One row per page key with ``copies`` and ``fetches``; accepts raw or compacted rows.

    Raw archive rows count one copy each and their distinct fetch times. Rows
    that already carry ``copies`` and ``fetches`` (a compacted archive) add
    their counts, so compacting a compacted archive returns it unchanged and a
    compacted archive plus newly arrived raw rows compacts in one pass.
    """
    if "copies" not in rows.columns:
        return compact_pages(rows, counts=True).select(*ARCHIVE_COLUMNS)
    return latest_per_key(
        rows.select(*ARCHIVE_COLUMNS).withColumnRenamed("copies", "_c").withColumnRenamed("fetches", "_f"),
        PAGE_KEY, ["fetched_at"],
        [F.sum("_c").cast("bigint").alias("copies"), F.sum("_f").cast("bigint").alias("fetches")],
    ).select(*ARCHIVE_COLUMNS)


def compact_response_archive(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the archive compacted to one row per page request (latest fetch, copy counts) and read it back."""
    t = Inputs(spark, base_dir)
    target = out_dir or fresh_output_dir(spark, "response_pages_compacted")
    compact_archive(t.response_pages).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*ARCHIVE_COLUMNS)


# DuckDB statement of the replayed collector tables: page compaction, a
# recursive walk of next-page tokens, strict typed field access and
# first-hit-wins per (area_id, place_id). ``{dataset}`` and ``{tag}`` select the table.
_COLLECT_SQL = """
WITH RECURSIVE
pg AS (SELECT area_id, dataset, search_ord, request_token, body, fetched_at FROM response_pages
       WHERE dataset = '{dataset}'
       QUALIFY row_number() OVER (PARTITION BY area_id, dataset, search_ord, request_token
                                  ORDER BY fetched_at DESC, body DESC NULLS LAST) = 1),
t AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM pg),
tk AS (SELECT *, CASE WHEN json_type(j, '$.next_page_token') = 'VARCHAR'
                      THEN nullif(json_extract_string(j, '$.next_page_token'), '') END AS nxt FROM t),
chain(area_id, dataset, search_ord, request_token, nxt, page_number, visited) AS (
  SELECT area_id, dataset, search_ord, request_token, nxt, 1, [''] FROM tk WHERE request_token IS NULL
  UNION ALL
  SELECT tk.area_id, tk.dataset, tk.search_ord, tk.request_token, tk.nxt, c.page_number + 1,
         list_append(c.visited, tk.request_token)
  FROM chain c JOIN tk ON tk.area_id = c.area_id AND tk.dataset = c.dataset AND tk.search_ord = c.search_ord
                       AND tk.request_token = c.nxt
  WHERE NOT list_contains(c.visited, tk.request_token)),
pages AS (SELECT c.area_id, c.dataset, c.search_ord, c.page_number, tk.j FROM chain c JOIN tk
          ON tk.area_id = c.area_id AND tk.dataset = c.dataset AND tk.search_ord = c.search_ord
          AND tk.request_token IS NOT DISTINCT FROM c.request_token),
idx AS (SELECT *, unnest(range(CASE WHEN json_type(j, '$.results') = 'ARRAY'
                                    THEN CAST(json_array_length(j, '$.results') AS BIGINT) ELSE 0 END)) AS pos FROM pages),
el AS (SELECT area_id, dataset, search_ord, page_number, pos,
              json_extract(j, '$.results[' || pos || ']') AS e FROM idx),
hits AS (SELECT area_id, search_ord, page_number, pos,
  CASE WHEN json_type(e, '$.place_id') = 'VARCHAR' THEN json_extract_string(e, '$.place_id') END AS place_id,
  CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS name,
  CASE WHEN json_type(e, '$.vicinity') = 'VARCHAR' THEN json_extract_string(e, '$.vicinity') END AS address,
  CASE WHEN json_type(e, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(e, '$.rating') AS DOUBLE) END AS rating,
  CASE WHEN json_type(e, '$.user_ratings_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND CAST(json_extract(e, '$.user_ratings_total') AS DOUBLE)
            = floor(CAST(json_extract(e, '$.user_ratings_total') AS DOUBLE))
       THEN CAST(CAST(json_extract(e, '$.user_ratings_total') AS DOUBLE) AS BIGINT) END AS user_ratings_total,
  CASE WHEN json_type(e, '$.business_status') = 'VARCHAR'
       THEN json_extract_string(e, '$.business_status') END AS business_status,
  CASE WHEN json_type(e, '$.geometry.location.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(e, '$.geometry.location.lat') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(e, '$.geometry.location.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(e, '$.geometry.location.lng') AS DOUBLE) END AS longitude
  FROM el WHERE json_type(e) <> 'NULL'),
firsts AS (SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY area_id, place_id
                                                          ORDER BY search_ord, page_number, pos) = 1)
SELECT f.area_id, s.{tag_col} AS {tag}, f.place_id, f.name, f.address, f.rating, f.user_ratings_total,
       f.business_status, f.latitude, f.longitude
FROM firsts f LEFT JOIN (SELECT DISTINCT dataset, search_ord, keyword, place_type FROM searches
                         WHERE dataset = '{dataset}') s USING (search_ord)
"""

COLLECT_COMPETITORS_SQL = _COLLECT_SQL.format(dataset="competitors", tag_col="keyword", tag="keyword_used")
COLLECT_WORKSHOPS_SQL = _COLLECT_SQL.format(dataset="workshops", tag_col="place_type", tag="business_type")

# DuckDB statement of the chain integrity report: the same compaction and
# recursive walk as above, with a loop being a token that names a page
# already visited on the chain.
CHAIN_INTEGRITY_SQL = """
WITH RECURSIVE
pg AS (SELECT area_id, dataset, search_ord, request_token, body, fetched_at FROM response_pages
       QUALIFY row_number() OVER (PARTITION BY area_id, dataset, search_ord, request_token
                                  ORDER BY fetched_at DESC, body DESC NULLS LAST) = 1),
t AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM pg),
tk AS (SELECT *, CASE WHEN json_type(j, '$.next_page_token') = 'VARCHAR'
                      THEN nullif(json_extract_string(j, '$.next_page_token'), '') END AS nxt,
              CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status
       FROM t),
chain(area_id, dataset, search_ord, request_token, nxt, page_number, visited) AS (
  SELECT area_id, dataset, search_ord, request_token, nxt, 1, [''] FROM tk WHERE request_token IS NULL
  UNION ALL
  SELECT tk.area_id, tk.dataset, tk.search_ord, tk.request_token, tk.nxt, c.page_number + 1,
         list_append(c.visited, tk.request_token)
  FROM chain c JOIN tk ON tk.area_id = c.area_id AND tk.dataset = c.dataset AND tk.search_ord = c.search_ord
                       AND tk.request_token = c.nxt
  WHERE NOT list_contains(c.visited, tk.request_token)),
reached AS (SELECT c.area_id, c.dataset, c.search_ord, c.nxt, c.visited, tk.j, tk.status FROM chain c JOIN tk
            ON tk.area_id = c.area_id AND tk.dataset = c.dataset AND tk.search_ord = c.search_ord
            AND tk.request_token IS NOT DISTINCT FROM c.request_token),
r AS (SELECT area_id, dataset, search_ord, count(*) AS reachable,
             bool_or(c.nxt IS NOT NULL AND list_contains(c.visited, c.nxt)) AS loops,
             bool_or(j IS NULL OR status IS NULL OR status NOT IN ('OK', 'ZERO_RESULTS')) AS failed
      FROM reached c GROUP BY ALL),
k AS (SELECT area_id, dataset, search_ord, count(*) AS page_keys, bool_or(request_token IS NULL) AS has_first_page
      FROM pg GROUP BY ALL),
n AS (SELECT area_id, dataset, search_ord, count(*) AS rows FROM response_pages GROUP BY ALL)
SELECT n.area_id, n.dataset, n.search_ord, n.rows, k.page_keys, k.has_first_page,
       coalesce(r.reachable, 0) AS reachable, k.page_keys - coalesce(r.reachable, 0) AS orphans,
       coalesce(r.loops, false) AS loops, coalesce(r.failed, false) AS failed
FROM n JOIN k USING (area_id, dataset, search_ord) LEFT JOIN r USING (area_id, dataset, search_ord)
"""

# DuckDB prefix shared by the statements below: compaction, the recursive
# chain walk of both datasets, and one row per non-NULL result element of a
# reachable page with the eight place fields read strictly by JSON type.
REPLAY_CTE_SQL = """
WITH RECURSIVE
pg AS (SELECT area_id, dataset, search_ord, request_token, body, fetched_at FROM response_pages
       QUALIFY row_number() OVER (PARTITION BY area_id, dataset, search_ord, request_token
                                  ORDER BY fetched_at DESC, body DESC NULLS LAST) = 1),
t AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM pg),
tk AS (SELECT *, CASE WHEN json_type(j, '$.next_page_token') = 'VARCHAR'
                      THEN nullif(json_extract_string(j, '$.next_page_token'), '') END AS nxt FROM t),
chain(area_id, dataset, search_ord, request_token, nxt, page_number, visited) AS (
  SELECT area_id, dataset, search_ord, request_token, nxt, 1, [''] FROM tk WHERE request_token IS NULL
  UNION ALL
  SELECT tk.area_id, tk.dataset, tk.search_ord, tk.request_token, tk.nxt, c.page_number + 1,
         list_append(c.visited, tk.request_token)
  FROM chain c JOIN tk ON tk.area_id = c.area_id AND tk.dataset = c.dataset AND tk.search_ord = c.search_ord
                       AND tk.request_token = c.nxt
  WHERE NOT list_contains(c.visited, tk.request_token)),
reached AS (SELECT c.area_id, c.dataset, c.search_ord, c.page_number, c.request_token, tk.fetched_at, tk.j,
                   tk.body FROM chain c JOIN tk
            ON tk.area_id = c.area_id AND tk.dataset = c.dataset AND tk.search_ord = c.search_ord
            AND tk.request_token IS NOT DISTINCT FROM c.request_token),
idx AS (SELECT *, unnest(range(CASE WHEN json_type(j, '$.results') = 'ARRAY'
                                    THEN CAST(json_array_length(j, '$.results') AS BIGINT) ELSE 0 END)) AS pos
        FROM reached),
el AS (SELECT area_id, dataset, search_ord, page_number, pos,
              json_extract(j, '$.results[' || pos || ']') AS e FROM idx),
hits AS (SELECT area_id, dataset, search_ord, page_number, pos,
  CASE WHEN json_type(e, '$.place_id') = 'VARCHAR' THEN json_extract_string(e, '$.place_id') END AS place_id,
  CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS name,
  CASE WHEN json_type(e, '$.vicinity') = 'VARCHAR' THEN json_extract_string(e, '$.vicinity') END AS address,
  CASE WHEN json_type(e, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(e, '$.rating') AS DOUBLE) END AS rating,
  CASE WHEN json_type(e, '$.user_ratings_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND CAST(json_extract(e, '$.user_ratings_total') AS DOUBLE)
            = floor(CAST(json_extract(e, '$.user_ratings_total') AS DOUBLE))
       THEN CAST(CAST(json_extract(e, '$.user_ratings_total') AS DOUBLE) AS BIGINT) END AS user_ratings_total,
  CASE WHEN json_type(e, '$.business_status') = 'VARCHAR'
       THEN json_extract_string(e, '$.business_status') END AS business_status,
  CASE WHEN json_type(e, '$.geometry.location.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(e, '$.geometry.location.lat') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(e, '$.geometry.location.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(e, '$.geometry.location.lng') AS DOUBLE) END AS longitude
  FROM el WHERE json_type(e) <> 'NULL'),
tags AS (SELECT DISTINCT ON (dataset, search_ord) dataset, search_ord,
                CASE dataset WHEN 'competitors' THEN keyword WHEN 'workshops' THEN place_type END AS tag
         FROM searches)"""

# Every hit of both datasets, numbered per site and dataset in collection order.
UNION_HITS_SQL = REPLAY_CTE_SQL + """
SELECT h.area_id, h.dataset,
       row_number() OVER (PARTITION BY h.area_id, h.dataset ORDER BY h.search_ord, h.page_number, h.pos) AS seq,
       h.search_ord, h.page_number, h.pos, h.place_id, g.tag
FROM hits h LEFT JOIN tags g USING (dataset, search_ord)
"""

# What each competitor search adds per site.
KEYWORD_YIELD_SQL = REPLAY_CTE_SQL + """,
p AS (SELECT area_id, search_ord, count(*) AS pages FROM reached WHERE dataset = 'competitors' GROUP BY ALL),
h AS (SELECT area_id, search_ord, count(*) AS hits FROM hits WHERE dataset = 'competitors' GROUP BY ALL),
f AS (SELECT * FROM hits WHERE dataset = 'competitors' AND place_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY area_id, place_id ORDER BY search_ord, page_number, pos) = 1),
n AS (SELECT area_id, search_ord, count(*) AS new_places FROM f GROUP BY ALL)
SELECT p.area_id, p.search_ord, s.keyword, p.pages, coalesce(h.hits, 0) AS hits,
       coalesce(n.new_places, 0) AS new_places
FROM p LEFT JOIN h USING (area_id, search_ord) LEFT JOIN n USING (area_id, search_ord)
LEFT JOIN (SELECT DISTINCT ON (search_ord) search_ord, keyword FROM searches WHERE dataset = 'competitors') s
       USING (search_ord)
"""

# Reachable pages by dataset and response status.
STATUS_SUMMARY_SQL = REPLAY_CTE_SQL + """
SELECT dataset, CASE WHEN j IS NULL THEN 'CORRUPT'
                     WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status')
                     ELSE 'MISSING' END AS status,
       count(*) AS pages, count(DISTINCT area_id) AS areas
FROM reached GROUP BY ALL
"""

# DuckDB condition: a result element holds a collector field of the wrong JSON type.
_ELEMENT_MISTYPED_SQL = " OR ".join(
    [f"coalesce(json_type(e, '$.{f}') NOT IN ('VARCHAR', 'NULL'), false)"
     for f in ("place_id", "name", "vicinity", "business_status")]
    + [f"coalesce(json_type(e, '$.{f}') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)"
       for f in ("rating", "user_ratings_total", "geometry.location.lat", "geometry.location.lng")])

# Every archive row decoded: status, token, result count and corruption.
PARSE_PAGES_SQL = f"""
WITH t AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
           FROM response_pages),
u AS (SELECT *, CASE WHEN json_type(j, '$.results') = 'ARRAY' THEN json_extract(j, '$.results[*]') END AS els
      FROM t)
SELECT area_id, dataset, search_ord, request_token, fetched_at,
       CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
       CASE WHEN json_type(j, '$.next_page_token') = 'VARCHAR'
            THEN json_extract_string(j, '$.next_page_token') END AS next_page_token,
       CAST(len(els) AS INTEGER) AS n_results,
       j IS NULL OR coalesce(len(list_filter(els, lambda e: {_ELEMENT_MISTYPED_SQL})) > 0, false) AS is_corrupt
FROM u
"""

# Each reachable page with its result count, token presence, status and corruption.
PAGE_AUDIT_SQL = REPLAY_CTE_SQL + f""",
u AS (SELECT *, CASE WHEN json_type(j, '$.results') = 'ARRAY' THEN json_extract(j, '$.results[*]') END AS els
      FROM reached)
SELECT area_id, dataset, search_ord, page_number, CAST(coalesce(len(els), 0) AS INTEGER) AS n_results,
       coalesce(json_type(j, '$.next_page_token') = 'VARCHAR', false) AS has_token,
       CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
       j IS NULL OR coalesce(len(list_filter(els, lambda e: {_ELEMENT_MISTYPED_SQL})) > 0, false) AS is_corrupt
FROM u
"""

# The chain pages, the hits and their projections, as the replay views return them.
FOLLOW_PAGES_SQL = REPLAY_CTE_SQL + """
SELECT area_id, dataset, search_ord, page_number, request_token, fetched_at FROM reached
"""

EXPLODE_RESULTS_SQL = REPLAY_CTE_SQL + """
SELECT area_id, dataset, search_ord, page_number, pos, place_id FROM hits
"""

PROJECT_PLACES_SQL = REPLAY_CTE_SQL + """
SELECT area_id, dataset, search_ord, page_number, pos, place_id, name, address, rating, user_ratings_total,
       business_status, latitude, longitude FROM hits
"""

TAG_SEARCH_SQL = REPLAY_CTE_SQL + """
SELECT h.area_id, h.dataset, h.search_ord, h.page_number, h.pos, h.place_id, g.tag
FROM hits h LEFT JOIN tags g USING (dataset, search_ord)
"""

# First hit per site, dataset and place, and the per-site counts and preview built on it.
_FIRSTS_CTE = REPLAY_CTE_SQL + """,
firsts AS (SELECT *, count(*) OVER (PARTITION BY area_id, dataset, place_id) AS hits FROM hits
           QUALIFY row_number() OVER (PARTITION BY area_id, dataset, place_id
                                      ORDER BY search_ord, page_number, pos) = 1)"""

DEDUP_FIRST_SQL = _FIRSTS_CTE + """
SELECT area_id, dataset, place_id, search_ord AS first_search_ord, page_number AS first_page, pos AS first_pos,
       name, hits FROM firsts
"""

COUNT_PLACES_SQL = _FIRSTS_CTE + """,
n AS (SELECT area_id, dataset, count(*) AS n FROM firsts GROUP BY ALL)
SELECT a.area_id, d.dataset, coalesce(n.n, 0) AS n
FROM study_areas a CROSS JOIN (VALUES ('competitors'), ('workshops')) d(dataset)
LEFT JOIN n ON n.area_id = a.area_id AND n.dataset = d.dataset
"""

PREVIEW_SQL = _FIRSTS_CTE + """,
p AS (SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY area_id, search_ord, page_number, pos)
             AS row_no, area_id, place_id, name, rating, business_status FROM firsts)
SELECT * FROM p WHERE row_no <= 5
"""

KEYWORD_OVERLAP_SQL = REPLAY_CTE_SQL + """,
found AS (SELECT DISTINCT area_id, place_id, search_ord FROM hits
          WHERE dataset = 'competitors' AND place_id IS NOT NULL)
SELECT a.area_id, a.search_ord AS ord_a, b.search_ord AS ord_b, count(*) AS shared
FROM found a JOIN found b ON a.area_id = b.area_id AND a.place_id = b.place_id AND a.search_ord < b.search_ord
GROUP BY ALL
"""

# Competitors per site and UTC fetch day: the collector's rules applied to
# each day's rows alone (every key below carries the day).
COMPETITOR_TREND_DAILY_SQL = """
WITH RECURSIVE
raw AS (SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS day FROM response_pages
        WHERE dataset = 'competitors'),
pg AS (SELECT * FROM raw
       QUALIFY row_number() OVER (PARTITION BY day, area_id, search_ord, request_token
                                  ORDER BY fetched_at DESC, body DESC NULLS LAST) = 1),
tk AS (SELECT *, CASE WHEN json_type(j, '$.next_page_token') = 'VARCHAR'
                      THEN nullif(json_extract_string(j, '$.next_page_token'), '') END AS nxt
       FROM (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM pg)),
chain(day, area_id, search_ord, request_token, nxt, page_number, visited) AS (
  SELECT day, area_id, search_ord, request_token, nxt, 1, [''] FROM tk WHERE request_token IS NULL
  UNION ALL
  SELECT tk.day, tk.area_id, tk.search_ord, tk.request_token, tk.nxt, c.page_number + 1,
         list_append(c.visited, tk.request_token)
  FROM chain c JOIN tk ON tk.day = c.day AND tk.area_id = c.area_id AND tk.search_ord = c.search_ord
                       AND tk.request_token = c.nxt
  WHERE NOT list_contains(c.visited, tk.request_token)),
reached AS (SELECT c.day, c.area_id, c.search_ord, c.page_number, tk.j FROM chain c JOIN tk
            ON tk.day = c.day AND tk.area_id = c.area_id AND tk.search_ord = c.search_ord
            AND tk.request_token IS NOT DISTINCT FROM c.request_token),
idx AS (SELECT *, unnest(range(CASE WHEN json_type(j, '$.results') = 'ARRAY'
                                    THEN CAST(json_array_length(j, '$.results') AS BIGINT) ELSE 0 END)) AS pos
        FROM reached),
el AS (SELECT day, area_id, search_ord, page_number, pos, json_extract(j, '$.results[' || pos || ']') AS e FROM idx),
hits AS (SELECT day, area_id, search_ord, page_number, pos,
                CASE WHEN json_type(e, '$.place_id') = 'VARCHAR' THEN json_extract_string(e, '$.place_id') END
                  AS place_id,
                CASE WHEN json_type(e, '$.business_status') = 'VARCHAR'
                     THEN json_extract_string(e, '$.business_status') END AS business_status
         FROM el WHERE json_type(e) <> 'NULL'),
firsts AS (SELECT * FROM hits WHERE place_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY day, area_id, place_id ORDER BY search_ord, page_number, pos) = 1),
n AS (SELECT day, area_id, count(*) AS competitors,
             count(*) FILTER (WHERE business_status IS NULL OR NOT starts_with(business_status, 'CLOSED'))
               AS open_competitors FROM firsts GROUP BY ALL)
SELECT d.area_id, d.day, coalesce(n.competitors, 0) AS competitors, coalesce(n.open_competitors, 0) AS open_competitors
FROM (SELECT DISTINCT area_id, day FROM raw WHERE request_token IS NULL) d LEFT JOIN n USING (area_id, day)
"""

# The compacted archive: latest fetch per page key, greatest body on ties.
COMPACT_RESPONSE_ARCHIVE_SQL = """
SELECT area_id, dataset, search_ord, request_token,
       first(body ORDER BY fetched_at DESC, body DESC NULLS LAST) AS body, max(fetched_at) AS fetched_at,
       count(*) AS copies, count(DISTINCT fetched_at) AS fetches
FROM response_pages GROUP BY ALL
"""

# One request per site and search term, coordinates in shortest plain decimal form.
SEARCH_REQUESTS_SQL = """
SELECT a.area_id, s.dataset, s.search_ord, CAST(a.latitude AS VARCHAR) || ',' || CAST(a.longitude AS VARCHAR) AS location,
       a.radius, s.place_type, s.keyword
FROM study_areas a CROSS JOIN searches s
"""

# The first page of each due search that is failed, or named but not archived.
RECOLLECTION_PLAN_SQL = REPLAY_CTE_SQL + """,
r AS (SELECT c.*, k.j IS NULL OR coalesce(CASE WHEN json_type(k.j, '$.status') = 'VARCHAR' THEN json_extract_string(k.j, '$.status') END
                                          NOT IN ('OK', 'ZERO_RESULTS'), true) AS failed
      FROM chain c JOIN tk k ON k.area_id = c.area_id AND k.dataset = c.dataset AND k.search_ord = c.search_ord
                             AND k.request_token IS NOT DISTINCT FROM c.request_token),
bad AS (SELECT area_id, dataset, search_ord, page_number, 'failed' AS reason FROM r WHERE failed
        UNION ALL
        SELECT area_id, dataset, search_ord, page_number + 1, 'missing' FROM r
        WHERE nxt IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tk k WHERE k.area_id = r.area_id AND k.dataset = r.dataset
                                              AND k.search_ord = r.search_ord AND k.request_token = r.nxt)
        UNION ALL
        SELECT a.area_id, s.dataset, s.search_ord, 1, 'missing' FROM study_areas a CROSS JOIN searches s
        WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.area_id = a.area_id AND r.dataset = s.dataset AND r.search_ord = s.search_ord))
SELECT area_id, dataset, search_ord, arg_min(reason, page_number) AS reason, CAST(min(page_number) AS INTEGER) AS page_number
FROM bad WHERE area_id IN (SELECT area_id FROM study_areas WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND radius > 0)
          AND (dataset, search_ord) IN (SELECT (dataset, search_ord) FROM searches)
GROUP BY ALL
"""
