"""Each operator on small rows, against brute force, an exact round trip or known answers."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitescope.llm import (code_search, exact_copies, jaccard_join, language, line_runs, mixing, packing,
                           surrogates)

WORDS = {"en": "the house and river with many green hills under bright morning light".split(),
         "de": "das haus und der fluss mit vielen grünen hügeln unter hellem licht".split()}
ODD_TEXTS = [None, "", " \n\t", "one", "...", "A b", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: two languages, copies, near copies, odd rows, and columns with clashing names."""
    pick, rows = random.Random(1), []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        rows.append((i, " ".join(pick.choice(WORDS[lang]) for _ in range(60)), lang))
    for i in range(120, 140):
        words = rows[i % 7][1].split()
        words[i % 50] = "changed"
        rows.append((i, " ".join(words), rows[i % 7][2]))
    rows += [(140 + i, rows[3][1].replace(" ", "  "), "de") for i in range(5)] + [(150 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[0], (None, "no id", None)]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, node int, pivot string").cache()


def test_exact_copies(docs):
    rows = docs.select("doc_id", "text").collect()
    key = lambda t: "".join(c for c in t or "" if c not in " \t\n\r\x0b\x0c")
    groups = {}
    for i, t in rows:
        groups.setdefault(key(t), []).append((-len(t or ""), i is None, i))
    for r in exact_copies.mark_copies(docs).collect():
        group = next(g for k, g in groups.items() if hashlib.sha256(k.encode()).hexdigest() == r["text_sha256"])
        assert (r["keep_id"], r["group_size"]) == (min(group)[2], len(group)) and r["kept"] == (r["doc_id"] == r["keep_id"])


def test_near_copies_equal_all_pairs(docs):
    rows = docs.where("doc_id is not null").select("doc_id", "text").distinct().collect()
    sets = {}
    for i, t in rows:
        words = (t or "").encode().lower().split()
        n = min(3, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_copies(docs, 3, 80).collect() if r["doc_id"] is not None}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_groups_of_near_copies_need_few_comparisons(spark, monkeypatch):
    """Made-up texts: one text with another word changed in each copy, so that most copies link directly."""
    words, compared, linked = [f"w{i}" for i in range(300)], [], jaccard_join.linked
    rows = [(i, " ".join([*words[:i], f"changed{i}", *words[i + 1:]])) for i in range(300)]

    def counted(docs, nodes, pairs, size, percent):
        compared.append(pairs.count())
        return linked(docs, nodes, pairs, size, percent)

    monkeypatch.setattr(jaccard_join, "linked", counted)
    found = jaccard_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()
    assert len(found) == 300 and {r["component_id"] for r in found} == {0}
    assert sum(compared) <= 2 * len(rows)


def test_nearest_pair_of_a_large_component_is_found_before_the_shuffle(spark):
    # Component 1 has nearly all pairs; the nearest come last, equal ones in the order of their nodes.
    rows = [(i, 1000 + i, i % 3 + 10, 1, 50 - i // 10) for i in range(400)] + [(500, 1500, 10, 2, 99), (501, 1501, 13, 2, 99)]
    pairs = spark.createDataFrame(rows, "a long, b long, of_a long, of_b long, apart int").repartition(4)
    found = jaccard_join.nearest_pairs(pairs)
    first = {}
    for a, b, of_a, of_b, apart in rows:
        for side in (("a", of_a), ("b", of_b)):
            first[side] = min(first.get(side, (apart, a, b)), (apart, a, b))
    assert sorted(map(tuple, found.collect())) == sorted({pair[1:] for pair in first.values()})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "partial_min(struct(" in plan and "Window" not in plan


def test_lines_stay_in_the_last_document(spark):
    common = "A line that is long enough to count as repeated text"
    texts = [(i, f"own {i}\n {common.upper() if i % 2 else common}\t\nshort") for i in range(6)] + [(9, None), (10, "")]
    got = {r["doc_id"]: r for r in line_runs.drop_common_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [got[i]["n_dropped"] for i in range(6)] == [1] * 5 + [0]
    assert got[0]["text"] == "own 0\nshort" and got[5]["text"] == texts[5][1] and got[9]["n_lines"] == 1


def test_packing_keeps_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack(docs, path, 128).toPandas().sort_values(["sequence_id", "offset"])
    assert ((packed.groupby("sequence_id")["length"].cumsum() - packed["length"]) == packed["offset"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 128
    assert packed["sequence_id"].nunique() <= 1.02 * packed["length"].sum() / 128 + 1
    from tokenizers import Tokenizer
    plain, encode = Tokenizer.from_file(path), packing.encoder(path)
    for text in ["It's  two\n\n spaces ", "Well, \"so\"... it's,and été, (too)! 5% of A1, x", "plain words, no more", "a\nb c", " x y　z", " lead", *filter(None, ODD_TEXTS)]:
        assert encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_linear_program_covers_every_length():
    lengths, counts = np.unique(np.random.default_rng(1).integers(1, 256, 3000), return_counts=True)
    solved = packing.fractional_configurations(lengths, counts, 256)
    covered = np.zeros(len(lengths))
    for chosen, times in solved:
        assert sum(lengths[i] * n for i, n in chosen.items()) <= 256
        covered[list(chosen)] += times * np.fromiter(chosen.values(), float)
    assert covered == pytest.approx(counts)
    plan = packing.plan_sequences(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), 256)
    assert sum(int(times) for _, times in solved) >= 0.9 * sum(n for _, n in plan)
    assert sum(n for _, n in plan) <= 1.02 * (lengths @ counts) / 256 + 1


def test_languages(docs):
    models = language.fit_languages(docs)
    got = {r["doc_id"]: r for r in language.predict_languages(docs, models).collect()}
    assert all(got[i]["lang_pred"] == ("en", "de")[i % 2] for i in range(120))
    assert all(got[i]["lang_pred"] == "und" and got[i]["rejected"] for i in (150, 151, 152, 154))
    assert language.predict_languages(docs, language.fit_languages(docs.where("lang = 'xx'"))).where("lang_pred != 'und'").isEmpty()


def test_index_finds_all_codes_within_the_radius_with_fewer_probes():
    random = np.random.default_rng(3)
    codes = random.integers(0, 1 << 63, 3000, dtype=np.uint64)
    # Near codes as well as unrelated ones.
    codes[::2] = codes[0] ^ np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, (1500, 20), dtype=np.uint64), axis=1)
    for radius in (0, 3, 14, 27, 32):
        index = code_search.MultiIndex(codes, radius)
        assert index.within(codes[0]).tolist() == np.flatnonzero(np.bitwise_count(codes ^ codes[0]) <= radius).tolist()
    # 32 bits over four substrings: one of them differs in up to 8 bits, or else another in up to 7.
    assert [len(flips) for flips, *_ in index.tables] == [39203, 26333, 26333, 26333]


def test_equal_vectors_come_in_order_whatever_rounding_does():
    x = np.array([[1.0, 2.0], [3.0, 1.0], [1.0, 2.0], [1.0, 2.0], [0.0, 1.0]])
    rough = np.array([5.0, 5.0 - 1e-15, 5.0 + 1e-15, 5.0, 2.0])
    places, scores = code_search.best_of(np.arange(5), rough, x, np.array([1.0, 2.0]), 2, 1e-12)
    assert (places.tolist(), scores.tolist()) == ([0, 1], [5.0, 5.0])


def test_nearest_vectors_against_brute_force(spark):
    x = np.random.default_rng(0).normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (720, [0.0] * 16), (740, [float("nan")] * 16), (760, [1.0, None] * 8)]
    found = code_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).toPandas()
    hits = 0
    for i in range(0, 600, 20):
        score = x @ x[i]
        score[i] = -np.inf
        hits += len(set(np.argsort(-score)[:5]) & set(found.loc[found["query_id"] == i, "vec_id"]))
    assert hits >= 0.9 * 150 and found["query_id"].nunique() == 30


def test_mixing_meets_its_targets(docs):
    labels = docs.where("lang is not null and doc_id < 100").select("doc_id", F.col("lang").alias("domain"))
    got = mixing.mix(docs, labels, {"en": 0.8, "de": 0.2}).toPandas()
    tokens = got["n_tokens"] * got["rate"]
    assert (tokens * got["p_en"]).sum() / tokens.sum() == pytest.approx(0.8, abs=0.01) and (got["rate"] >= 0).all()
    assert set(mixing.mix(docs, labels.where("false"), {"en": 0.8, "de": 0.2}).toPandas()["rate"]) == {1.0}


def test_surrogates(spark):
    # All people, numbers and keys here are invented.
    texts = ["Anna Weber, anna@mail.example.com, +1 (407) 555-7710", "Mrs Weber; ANNA@mail.example.com; +1 407 555 7710; 1.2.3.4",
             None, "", "12 apples for the anna of it", 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(docs, "key").collect()}
    assert [got[i] for i in (2, 3, 4)] == texts[2:5]
    assert not any(x in got[0] + got[1] + got[5] for x in ("Weber", "anna@", "ANNA@", "7710", "1.2.3.4", "24be"))
    name = got[0].split(",")[0].split()[1]
    assert f"Mrs {name};" in got[1] and got[0].split(",")[0].split()[0] in surrogates.GIVEN_NAMES["female", "latin"]
    digits = lambda t: "".join(c for c in t if c.isdigit())
    assert digits(got[0].split(", ")[2]) == digits(got[1].split("; ")[2])


def test_signatures_never_overstate_how_far_sets_are_apart(spark):
    random = np.random.default_rng(1)
    every = np.unique(random.integers(0, 1 << 63, 9000).astype(np.uint64))
    sets = [every[:n] for n in (0, 3, 1000, 1100, 2048, 2100, 4000, 9000)] + [every[4000:8000]]
    rows = [(i, j, jaccard_join.signature(x).tolist(), jaccard_join.signature(y).tolist()) for i, x in enumerate(sets) for j, y in enumerate(sets)]
    apart = spark.createDataFrame(rows, "i int, j int, a array<long>, b array<long>").select(
        "i", "j", jaccard_join.signatures_apart(F.col("a"), F.col("b")).alias("apart")).collect()
    assert all(r["apart"] <= len(np.setxor1d(sets[r["i"]], sets[r["j"]])) for r in apart)
    found = {(r["i"], r["j"]): r["apart"] for r in apart}
    assert found[4, 4] == 0 and found[4, 5] > 0 and found[6, 8] > 1500


def test_telephone_numbers_of_many_countries(spark):
    # All numbers are invented.
    numbers = ["407-555-7710", "407.555.7710", "1-407-555-7710", "+33 1 23 45 67 89", "01 23 45 67 89", "+7 495 123-45-67",
               "8 (495) 123-45-67", "020 7946 0958", "(020) 7946 0958", "030/1234567", "+49 (0)30 123456"]
    other = "On 01.02.2023 14:30 and 2023-04-05, 1,234,567.89 of 12 345 678 people; version 10.20.3000, 0.123 4567"
    texts = [*(f"Call {x}, or write." for x in numbers), other]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in surrogates.replace_entities(docs, "key").collect()}
    shape = lambda text: "".join("0" if c.isdigit() else c for c in text)
    for i, number in enumerate(numbers):
        assert got[i]["kinds"] == ["phone"] and number not in got[i]["text"] and shape(got[i]["text"]) == shape(texts[i])
    assert got[len(numbers)]["text"] == other


def test_near_copies_are_linked_through_rows_without_id(spark):
    words = [f"w{i}" for i in range(24)]
    rows = [(1, words[:20]), (None, words[2:22]), (None, words[2:22]), (2, words[4:]), (None, ["other", "words"])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    got = [(r["doc_id"], r["component_id"]) for r in jaccard_join.near_copies(docs, 1, 80).collect()]
    assert Counter(got) == Counter([(1, 1), (2, 1), (None, 1), (None, 1), (None, None)])


def test_one_short_vector_does_not_displace_the_others(spark):
    x = np.random.default_rng(5).normal(size=(60, 8))
    vectors = spark.createDataFrame([(-20, [1.0, 2.0])] + [(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = code_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 3).toPandas()
    assert sorted(found["query_id"]) == [0] * 3 + [20] * 3 + [40] * 3 and -20 not in set(found["vec_id"])
