"""Approximate aggregates within their error bounds; the sample is reproducible."""

from __future__ import annotations

import math

from courtside.plans import player_reports
from tests.compare import duck

PLAYED = (
    "SELECT CAST(2000 + (gameId // 100000000000) % 100 AS INTEGER) AS season, personId, points "
    "FROM player_statistics WHERE personId <> 0 AND points IS NOT NULL"
)


def test_distinct_players_within_five_percent(spark, odd_dir):
    exact = dict(duck(odd_dir).execute(f"SELECT season, count(DISTINCT personId) FROM ({PLAYED}) GROUP BY 1").fetchall())
    got = {r.season: r.approx_players for r in player_reports.approx_distinct_players(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.05 * n


def test_points_quantiles_within_one_percent_of_rank(spark, odd_dir):
    con = duck(odd_dir)
    values = {}
    for season, pts in con.execute(f"SELECT season, list(points ORDER BY points) FROM ({PLAYED}) GROUP BY 1").fetchall():
        values[season] = pts
    for r in player_reports.approx_points_quantiles(spark, odd_dir).collect():
        v = values[r.season]
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions, (r.season, q, got)
            assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_sample_is_reproducible_and_stratified(spark, odd_dir):
    a = player_reports.box_score_sample(spark, odd_dir)
    b = player_reports.box_score_sample(spark, odd_dir.rstrip("/") + "/")
    key = ["gameId", "personId", "home", "loaded_at"]
    rows_a = sorted(tuple(r) for r in a.select(*key).collect())
    rows_b = sorted(tuple(r) for r in b.select(*key).collect())
    assert rows_a == rows_b
    total = duck(odd_dir).execute("SELECT count(*) FROM player_statistics").fetchone()[0]
    assert 0.005 * total <= len(rows_a) <= 0.02 * total
    per_season = {r.season: r["count"] for r in a.groupBy("season").count().collect()}
    assert len(per_season) >= 10
