"""Near-duplicate groups: documents whose word-shingle sets are similar, joined exactly.

A text's set holds its distinct runs of ``size`` words. Two texts link when
100 * |x & y| >= percent * |x | y|. The number of differing elements |x ^ y| is a
metric on such sets, and the join divides its space:

* Pivots are single shingles, rarest first. The set nearest to a pivot's own set
  among all pivots is the Voronoi region of that pivot: as every set is equally
  near to each shingle it holds, ties go to the rarest.
* Let P be the first k shingles of x. If y holds none of them, the triangle
  inequality by way of P gives |x ^ y| >= 2k - |x| + |y|. For k = |x| -
  ceil(percent * |x| / 100) + 1 this is more than linked sets may differ. So x
  is copied into the regions of its first k shingles, and linked sets always
  meet in a region.
* Inside a region a few documents become hubs. All others are compared with
  them, exactly, on whole sets. Documents that are already connected need no
  comparison, so a region is finished when one component is left; others go on
  with new, more numerous hubs from their smallest components. Small regions are
  compared at once. Large groups of near copies close in a round or two, without
  all their pairs: of the pairs between two components the nearest comes first,
  and one link makes all others needless.

Whole texts as pivots would not divide a corpus: unrelated texts are all at the
largest distance from each other and would be copied everywhere.

Equal sets are one node throughout. Which shingles are common only orders the
pivots; it never decides a link. Shingles and sets are told apart by 64-bit hashes.

Defined cases: a text without words (null, empty or white space) has an empty set,
links with nothing, and is its own component. Rows without a ``doc_id`` link like
others but give no component its id. With fewer than ``size`` words the
whole sequence is one shingle. Rows that repeat a ``doc_id`` are each compared. An
empty table gives an empty result. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitescope.llm.words import numbers, portions, word_numbers, words_of
from sitescope.operators.components import connected_components
from sitescope.session import cut_lineage, release_finished_steps

#: Common shingles that are ranked by their counts; all others count as rare.
RANKED = 1 << 16
#: A shingle is common if this many texts of one task's slice of the corpus hold it.
COMMON_IN_SLICE = 8
#: Regions of up to this many documents are compared whole in the first round; ``MORE`` times as many in each later one.
SMALL_REGION = 16
#: Hubs of a larger region in the first round; ``MORE`` times as many in each later one.
HUBS = 2
#: Pairs of the same two components that are compared first; ``MORE`` times as many each time that they do not link them.
PAIRS = 4
MORE = 16
#: Bits that tell which documents are wanted, before their texts are joined.
WANTED_BITS = 1 << 25
#: Least length of a signature; larger sets have about one bit for each element.
SIGNATURE_BITS = 1024
#: 64-bit numbers of the short signature that travels with a document's regions.
BRIEF = 4

MIX = np.uint64(0xD6E8FEB86659FD93)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words, given as hashes."""
    if not len(words):
        return words
    width = min(size, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = (runs ^ words[i:len(words) - width + 1 + i]) * MIX
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def sets_of(batch: pd.DataFrame, size: int, lookup) -> Iterator[tuple[object, np.ndarray]]:
    """(doc_id, set) for each row."""
    for part in portions(batch):
        for doc, text in zip(part["doc_id"], part["text"], strict=True):
            yield doc, shingles(numbers(words_of(text), lookup), size)


def node_number(held: np.ndarray) -> int:
    """One number for a set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(held.tobytes())).astype(np.int64))


def signature(held: np.ndarray) -> np.ndarray:
    """For each value of the last bits of the elements, whether an odd number has it; as 64-bit numbers."""
    bits = max(SIGNATURE_BITS, 1 << max(len(held) - 1, 0).bit_length())
    return np.packbits(np.bincount((held % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).view(np.int64)


def brief_signature(long: np.ndarray) -> np.ndarray:
    """The signature of ``BRIEF`` numbers that belongs to a longer one."""
    return np.bitwise_xor.reduce(long.reshape(-1, BRIEF), axis=0)


def bits_apart(a: Column, b: Column, length: int) -> Column:
    """In how many bits two signatures of ``length`` numbers differ."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(length)), F.lit(0))


def signatures_apart(a: Column, b: Column) -> Column:
    """In how many bits two signatures differ; 0 if one has more than twice the length of the other.

    The exclusive or of a signature's halves is that set's signature of half the length.
    """
    differ, least = lambda x, y: x.bitwiseXOR(y), SIGNATURE_BITS // 64

    def as_short_as(one: Column, other: Column) -> Column:
        half = (F.size(one) / 2).cast("int")
        return F.when(F.size(one) > F.size(other), F.zip_with(F.slice(one, 1, half), F.slice(one, half + 1, half), differ)).otherwise(one)

    bits = F.zip_with(as_short_as(a, b), as_short_as(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    # Most signatures have the least length; for them no arrays are made.
    short = bits_apart(a, b, least)
    return F.when((F.size(a) == least) & (F.size(b) == least), short).otherwise(
        F.coalesce(F.aggregate(bits, F.lit(0), lambda total, x: total + x), F.lit(0)))


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Common shingles, most common last."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup, kept, held = word_numbers(), [], 0

        def common() -> pd.DataFrame:
            found, times = np.unique(np.concatenate(kept), return_counts=True)
            return pd.DataFrame({"shingle": found.view(np.int64), "times": times})[times >= COMMON_IN_SLICE]

        for batch in batches:
            for _, one in sets_of(batch, size, lookup):
                kept.append(one)
                held += len(one)
                if held > 1 << 22:
                    yield common()
                    kept, held = [], 0
        if kept:
            yield common()

    top = (docs.select("doc_id", "text").mapInPandas(counted, "shingle long, times long").groupBy("shingle")
           .agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(RANKED).toPandas())
    return top["shingle"].to_numpy(np.int64).view(np.uint64)[::-1].copy()


def nodes_and_regions(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """For each row: doc_id, a hash of the text, node, n_shingles, the signatures, and the pivots whose regions it is copied to."""
    ranked = common_shingles(docs, size)
    order = np.argsort(ranked)
    held = docs.sparkSession.sparkContext.broadcast((ranked[order], order + 1))
    columns = "doc_id long, text_hash long, node long, n_shingles long, signature array<long>, brief array<long>, pivots array<long>"

    def frame(out: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(out, columns=[x.split()[0] for x in columns.split(", ")]).astype({"doc_id": "Int64"})

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup, (common, rank) = word_numbers(), held.value
        for batch in batches:
            out = []
            for (doc, one), text_hash in zip(sets_of(batch, size, lookup), batch["text_hash"], strict=True):
                place = np.zeros(len(one), np.int64)
                if len(common) and len(one):
                    at = np.minimum(np.searchsorted(common, one), len(common) - 1)
                    place = np.where(common[at] == one, rank[at], 0)
                first = len(one) + percent * len(one) // -100 + 1 if len(one) else 0
                pivots = one[np.argsort(place, kind="stable")[:first]]
                marks = signature(one)
                out.append((doc, text_hash, node_number(one), len(one), marks, brief_signature(marks), pivots.view(np.int64)))
                if len(out) == 2000:
                    yield frame(out)
                    out = []
            yield frame(out)

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(rows, columns)


def possibly_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most rows whose doc_id is not ``wanted``, so that few texts are left to shuffle."""
    def bits(df: DataFrame) -> DataFrame:
        slot = F.pmod(F.xxhash64("doc_id"), F.lit(WANTED_BITS))
        return df.withColumn("_slot", slot).withColumns({"_word": F.expr("_slot div 64"), "_bit": F.expr("shiftleft(1L, cast(_slot % 64 as int))")})

    # At most WANTED_BITS / 64 rows, whatever the number of documents.
    known = bits(wanted).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return bits(docs).join(F.broadcast(known), "_word").where(F.col("_bits").bitwiseAND(F.col("_bit")) != 0).select(*docs.columns)


def whole_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of the ``wanted`` nodes, each with the id of one document that has this set, or the hash of its text if none has an id."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = word_numbers()
        for batch in batches:
            for part in portions(batch):
                found = [(node_number(one), one.view(np.int64)) for _, one in sets_of(part, size, lookup)]
                yield pd.DataFrame([x for x, node in zip(found, part["node"], strict=True) if x[0] == node], columns=["node", "shingles"])

    ids = wanted.where("doc_id is not null").select("doc_id", "node")
    with_id = possibly_among(docs.select("doc_id", "text"), ids).join(ids, "doc_id").select("text", "node")
    without = docs.where("doc_id is null").select("text").distinct().withColumn("text_hash", F.xxhash64("text")).join(
        wanted.where("doc_id is null").select("text_hash", "node"), "text_hash").select("text", "node")
    return with_id.unionByName(without).withColumn("doc_id", F.lit(0)).mapInPandas(rows, "node long, shingles array<long>")


def linked(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose whole sets are similar."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = cut_lineage(whole_sets(docs, cut_lineage(nodes.join(wanted, "node", "left_semi").select("node", "doc_id", "text_hash")), size))
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("sizes"))
            .where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b"))


def possible_pairs(labelled: DataFrame, hubs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b, of_a, of_b, apart): pairs of a hub a and another node b that sizes and signatures allow to link.

    ``of_a`` and ``of_b`` are their components, and ``apart`` is by how much the signatures differ.
    """
    smaller, larger = F.least("n_shingles", "hub_size"), F.greatest("n_shingles", "hub_size")
    # 100 * shared >= percent * union, with the sets' difference in place of what they share
    may_link = lambda apart, sizes: (100 + percent) * apart <= (100 - percent) * sizes
    pairs = (labelled.join(hubs, "pivot").where((F.col("place") > F.col("hub_place")) & (F.col("component") != F.col("hub_component")))
             .where((100 * smaller >= percent * larger) & may_link(bits_apart(F.col("brief"), F.col("hub_brief"), BRIEF), smaller + larger))
             .select(F.col("hub").alias("a"), F.col("node").alias("b"), F.col("hub_component").alias("of_a"), F.col("component").alias("of_b")).distinct())
    a, b = (nodes.select(F.col("node").alias(k), F.col("n_shingles").alias(f"size_{k}"), F.col("signature").alias(f"signature_{k}"))
            for k in "ab")
    apart = signatures_apart(F.col("signature_a"), F.col("signature_b"))
    return (pairs.join(a, "a").join(b, "b").select("a", "b", "of_a", "of_b", apart.alias("apart"), (F.col("size_a") + F.col("size_b")).alias("sizes"))
            .where(may_link(F.col("apart"), F.col("sizes"))).drop("sizes"))


def nearest_pairs(pairs: DataFrame) -> DataFrame:
    """(a, b) of the first pair of each component ``of_a`` and of each ``of_b``.

    A minimum is taken before pairs are shuffled, so a large component sends one pair from each task.
    """
    first = F.min(F.struct("apart", "a", "b")).alias("first")
    return pairs.groupingSets([["of_a"], ["of_b"]], "of_a", "of_b").agg(first).select("first.a", "first.b").distinct()


def between_components(pairs: DataFrame, components: DataFrame | None) -> DataFrame:
    """``pairs`` (a, b, apart) of different components, with their ``turn`` among all pairs of the same two."""
    for k in "ab":
        if components is None:
            pairs = pairs.withColumn(f"component_{k}", F.col(k))
            continue
        of = components.select(F.col("node").alias(k), F.col("component").alias(f"component_{k}"))
        pairs = pairs.join(of, k, "left").withColumn(f"component_{k}", F.coalesce(f"component_{k}", k))
    both = [f("component_a", "component_b") for f in (F.least, F.greatest)]
    return pairs.where("component_a != component_b").withColumn(
        "turn", F.row_number().over(Window.partitionBy(*both).orderBy("apart", "a", "b"))).select("a", "b", "apart", "turn")


def similar_sets(docs: DataFrame, regions: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame | None:
    """(node, component) of every node that is linked with another.

    ``regions`` holds (pivot, node, n_shingles, brief), and ``nodes`` the size, the signature
    and one document of each node.
    """
    components, small, few = None, SMALL_REGION, HUBS
    while True:
        if components is None:
            labelled = regions.withColumns({"component": F.col("node"), "members": F.lit(1)})
        else:
            members = components.join(components.groupBy("component").agg(F.count(F.lit(1)).alias("members")), "component")
            labelled = regions.join(members, "node", "left").withColumns({
                "component": F.coalesce("component", "node"), "members": F.coalesce("members", F.lit(1))})
        region = Window.partitionBy("pivot")
        # The order of two nodes is the same in all regions, so a pair has the same hub in all.
        labelled = cut_lineage(labelled.withColumns({
            "place": F.row_number().over(region.orderBy("members", F.xxhash64("node"), "node")), "held": F.count(F.lit(1)).over(region),
            "low": F.min("component").over(region), "high": F.max("component").over(region)}).where("low < high").drop("low", "high", "members"))
        if labelled.isEmpty():
            return components
        is_hub = F.col("place") <= F.when(F.col("held") <= small, small).otherwise(few)
        hubs = labelled.where(is_hub).select("pivot", F.col("node").alias("hub"), F.col("component").alias("hub_component"),
                                             F.col("n_shingles").alias("hub_size"), F.col("brief").alias("hub_brief"), F.col("place").alias("hub_place"))
        pairs = cut_lineage(possible_pairs(labelled, hubs, nodes, percent))
        release_finished_steps(docs.sparkSession)
        # The nearest pair of each component first: most others are then connected already.
        now = cut_lineage(nearest_pairs(pairs))
        later, turns = pairs.join(now, ["a", "b"], "left_anti").select("a", "b", "apart"), PAIRS
        while not now.isEmpty():
            links = cut_lineage(linked(docs, nodes, now.select("a", "b"), size, percent))
            if not links.isEmpty():
                if components is not None:
                    links = links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b")))
                components = cut_lineage(connected_components(links, "a", "b"))
            release_finished_steps(docs.sparkSession)
            left = cut_lineage(between_components(later, components))
            now, later, turns = left.where(F.col("turn") <= turns), left.where(F.col("turn") > turns).drop("turn"), turns * MORE
        regions = labelled.where(~is_hub).select(*regions.columns)
        small, few = small * MORE, few * MORE


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, and the smallest doc_id it is connected with."""
    rows = cut_lineage(nodes_and_regions(docs, size, percent))
    region = Window.partitionBy("pivot")
    regions = cut_lineage(rows.select(F.explode("pivots").alias("pivot"), "node").withColumns({
        "low": F.min("node").over(region), "high": F.max("node").over(region)}).where("low < high").select("pivot", "node").distinct())
    nodes = cut_lineage(rows.join(regions.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.when(F.col("doc_id").isNull(), F.col("text_hash"))).alias("text_hash"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("brief").alias("brief")))
    release_finished_steps(docs.sparkSession)
    components = similar_sets(docs, regions.join(nodes.select("node", "n_shingles", "brief"), "node"), nodes, size, percent)
    labelled = rows.drop("pivots", "signature", "brief")
    if components is None:
        labelled = labelled.withColumn("component", F.col("node"))
    else:
        labelled = labelled.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (labelled.where("n_shingles > 0").join(least, "component")
            .unionByName(labelled.where("n_shingles = 0").withColumn("component_id", F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document: 4-word shingles, at least 85 in 100 shared."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), size=4, percent=85)
