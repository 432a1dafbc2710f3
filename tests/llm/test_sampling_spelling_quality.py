"""Resampling, spelling variants and line quality on small made-up rows, against brute force and known answers."""

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from sitescope.llm import line_quality, spelling, target_sampling

ODD_TEXTS = [None, "", " \n\t", "one", "ÀÉ ß", "...", "word " * 3000, "\n" * 500]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with odd rows, a repeated row, a null id, and columns with clashing names."""
    pick = random.Random(3)
    words = "river house green field Ünder light stone 42 cloud-bank".split()
    rows = [(i, " ".join(pick.choice(words) for _ in range(pick.randrange(5, 60)))) for i in range(80)]
    rows += [(100 + i, t) for i, t in enumerate(ODD_TEXTS)] + [rows[0], (None, "no id " * 20)]
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "doc_id long, text string, n long, word string, score int").cache()


def test_crc_of_every_run_comes_from_prefixes():
    texts = [b"One two, three", None, b"", b"x", "é 9 — ü".encode(), b"long" * 5000 + b" tail end"]
    n_words, of, crcs = target_sampling.run_crcs(texts, 3)
    want = []
    for i, t in enumerate(texts):
        words = (t or b"").translate(target_sampling.WORD_BYTES).split()
        assert len(words) == n_words[i]
        want += [(i, crc32(b" ".join(words[k:k + n]))) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    assert Counter(zip(of.tolist(), crcs.tolist(), strict=True)) == Counter(want)


def test_resampling_draws_what_resembles_the_target(spark, docs):
    target = spark.createDataFrame([("river river river house",), (None,)], "text string")
    rows = target_sampling.resample(docs, target, percent=30).collect()
    assert len(rows) == docs.count()
    long_enough = sorted((r for r in rows if r["n_words"] >= 20), key=lambda r: (-r["score"], r["doc_id"] is not None, r["doc_id"]))
    drawn = sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, 30 * len(long_enough) // 100 + 1))
    assert [r["doc_id"] for r in drawn] == [r["doc_id"] for r in long_enough[:len(drawn)]]
    assert all(r["weight"] == 0 and r["rank"] is None for r in rows if not r["n_features"])
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    share = {r["doc_id"]: text[r["doc_id"]].count("river") / r["n_words"] for r in rows if r["n_words"] >= 20}
    weight = {r["doc_id"]: r["weight"] for r in rows}
    order = sorted(share, key=share.get)
    assert np.mean([weight[i] for i in order[-10:]]) > np.mean([weight[i] for i in order[:10]])


def test_resampling_of_nothing(spark, docs):
    assert target_sampling.resample(docs.limit(0), docs).count() == 0
    assert target_sampling.resample(docs, docs.limit(0)).count() == docs.count()


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def test_spelling_forms_equal_all_pairs(spark):
    pick = random.Random(5)
    words = ["".join(pick.choice("abÀ") for _ in range(pick.randrange(3, 8))) for _ in range(150)]
    texts = [" ".join(pick.choices(words, k=60)) for _ in range(40)] + ["Banana banana! banan bananas", "banana BANANA bananas bananas", None, ""]
    count = Counter(w for t in texts for w in spelling.LETTERS.findall((t or "").replace("B", "b").replace("A", "a").replace("N", "n")))
    known = {w: n for w, n in count.items() if len(w) >= 4 and n >= 2}
    near = {w: [v for v in known if one_edit_apart(w, v)] for w in known}
    form = {w: min(near[w], key=lambda v: (-known[v], v)) for w in known if near[w]}
    form = {w: v for w, v in form.items() if known[v] >= 2 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    rows = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    found = {tuple(r) for r in spelling.group_spellings(rows, 4, 2).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert found == {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert len({w for w in form.values()} & set(form)) > 0  # some forms lead further
    assert spelling.group_spellings(rows.limit(0)).count() == 0


def test_line_probabilities_equal_all_labellings():
    pick = np.random.default_rng(0)
    counts, follows = np.array([3, 1, 4]), pick.normal(size=(2, 2))
    evidence = pick.normal(size=8)
    good, pairs = line_quality.label_odds(counts, evidence, follows)
    for start, n in zip((0, 3, 4), counts, strict=True):
        total, by_line, by_pair = 0.0, np.zeros(n), np.zeros((n, 2, 2))
        for code in range(2**n):
            y = [code >> k & 1 for k in range(n)]
            p = np.exp(evidence[start:start + n] @ y + sum(follows[a, b] for a, b in zip(y, y[1:], strict=False)))
            total += p
            by_line += p * np.array(y)
            for k in range(1, n):
                by_pair[k, y[k - 1], y[k]] += p
        assert np.allclose(good[start:start + n], by_line / total)
        assert np.allclose(pairs[start:start + n], by_pair / total)


def test_quality_of_unseen_documents(spark):
    pick = random.Random(9)

    def text(good):
        words = ["".join(pick.choice("abcdefgh") for _ in range(pick.randrange(2, 8))) for _ in range(60)]
        lines = [" ".join(words[k:k + 12]) + "." if good else "$$ ".join(words[k:k + 12]).upper() for k in range(0, 60, 12)]
        return "\n".join(lines)

    rows = [(i, text(i % 3 > 0), i % 3 > 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t, _ in rows] + [(900 + i, t, 7, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "x", 7, "x")],
                                 "doc_id long, text string, quality int, figures string")
    labels = spark.createDataFrame([(i, int(q), 0) for i, _, q in rows if i % 4] + [(3, None, 0), (5000, 1, 1)], "doc_id long, quality int, toxic int")
    scores = {r["doc_id"]: r["score"] for r in line_quality.score_quality(docs, line_quality.fit_quality(docs, labels)).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert scores[900] == scores[901]
    assert np.mean([(scores[i] > 0.5) == q for i, _, q in rows if i % 4 == 0]) > 0.97


def test_quality_without_examples(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in line_quality.score_quality(docs, line_quality.fit_quality(docs, none)).collect()} == {0.5}
    assert line_quality.score_quality(docs.limit(0), line_quality.LineField()).count() == 0
