"""Page chains by doubling links equal a walk along them, whatever their length."""

import random

from sitescope.operators import chains


def walk(links):
    """(group, token) -> number, following one link at a time."""
    ahead = {(g, t): n for g, t, n in links}
    out = {}
    for g in {g for g, t, _ in links if t is None}:
        page, number = None, 1
        while (g, page) in ahead and (g, page) not in out:
            out[g, page] = number
            page, number = ahead[g, page] or "gone", number + 1
    return out


def test_chains_loops_orphans_and_missing_pages(spark, monkeypatch):
    pick, links = random.Random(2), []
    for g in range(30):
        n = pick.choice([1, 2, 3, 4, 5, 9, 17, 40])
        end = pick.choice([None, "", "t1", "missing", f"t{n - 1}"])
        links += [(g, f"t{i}" if i else None, f"t{i + 1}" if i < n - 1 else end) for i in range(n)]
        links += [(g, "orphan", "t1"), (g, "", "t1")]
    links += [(99, f"t{i}" if i else None, f"t{i + 1}") for i in range(1000)]
    steps, write = [], chains.cut_lineage
    monkeypatch.setattr(chains, "cut_lineage", lambda df: steps.append(df) or write(df))
    frame = spark.createDataFrame(links, "area_id long, request_token string, next_token string")
    got = {(r.area_id, r.request_token): r.page_number for r in chains.follow_chains(frame, ["area_id"]).collect()}
    assert got == walk(links) and got[99, "t999"] == 1000
    assert len(steps) <= 2 * 10 / chains.DOUBLINGS_A_STEP + 4
