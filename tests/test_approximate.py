"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

from rungs.plans import analytics_queries as aq
from tests.compare import data_root, duck


def test_distinct_raters_within_five_percent(spark):
    root = data_root("sf0.01")
    exact = dict(((p, c), n) for p, c, n in duck(root).execute(
        "SELECT period, chapter, count(DISTINCT rater_id) FROM capability_stage "
        "WHERE period IS NOT NULL AND chapter IS NOT NULL AND rater_id IS NOT NULL "
        "GROUP BY ALL").fetchall())
    got = {(r["period"], r["chapter"]): r["raters"]
           for r in aq.approx_distinct_raters(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_median_rank_within_one_percent(spark):
    root = data_root("sf0.01")
    con = duck(root)
    for r in aq.approx_level_median(spark, root).collect():
        levels = sorted(x for (x,) in con.execute(
            "SELECT level FROM capability_stage WHERE period = ? AND capability = ? "
            "AND level BETWEEN 0 AND 5", [r["period"], r["capability"]]).fetchall())
        n = len(levels)
        assert r["ratings"] == n
        ranks = [i + 1 for i, v in enumerate(levels) if v == r["median_level"]]
        # Ranks are whole numbers: for odd n the nearest rank to n/2 is half a rank away.
        slack = 0.5 if n % 2 else 0.0
        assert any(abs(k - n / 2) <= 0.01 * n + slack for k in ranks), (r, n)
