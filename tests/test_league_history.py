"""Record book, rosters, winning groups and shooting estimates against SQL and direct computations.

All players, teams and figures that a test lists are made up for it.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from courtside.plans import player_groups, records, rosters, shooting
from courtside.sources import raw
from tests.compare import assert_same

GAME = 22000000000000


def _box(spark, lines):
    """Box scores from dicts; a later load of the same line is a correction."""
    day = dt.datetime(2021, 1, 1)
    rows = [{"loaded_at": day, "home": True, "win": True, "points": 1} | line for line in lines]
    return spark.createDataFrame([tuple(r.get(c) for c in raw.BOX_SCORES_SCHEMA.names) for r in rows], raw.BOX_SCORES_SCHEMA)


@pytest.mark.parametrize(
    "job,sql",
    [
        (records.league_records, records.LEAGUE_RECORDS_SQL),
        (rosters.roster_history, rosters.ROSTER_HISTORY_SQL),
        (rosters.roster_reconciliation, rosters.ROSTER_RECONCILIATION_SQL),
        (player_groups.winning_player_groups, player_groups.WINNING_PLAYER_GROUPS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_matches_sql(spark, odd_dir, small_dir, job, sql):
    for folder in (odd_dir, small_dir):
        assert_same(job(spark, folder), sql, folder)


def test_records_with_ties_and_time_zones(spark):
    def line(game, person, tip, points):
        return {"gameId": GAME + game, "personId": person, "gameDate": tip, "points": points}

    box = _box(
        spark,
        [
            line(1, 7, "2020-12-01T19:00:00-05:00", 30),
            line(2, 8, "2020-12-01T18:00:00-06:00", 30),  # the same instant: a shared record
            line(3, 9, "2020-12-01T20:00:00-05:00", 30),  # equalled later: none
            line(4, 7, "2020-12-02T19:00:00-05:00", 41),
            line(5, 8, "2020-12-02T19:00:00-05:00", 40),  # below another at the same time
            line(6, 9, "no date", 99),
            line(7, 0, "2020-12-03T19:00:00-05:00", 120),  # a team's total
            line(8, 9, "2020-12-04T19:00:00-05:00", None),
        ],
    )
    found = sorted((r.gameId - GAME, r.value, r.previous_value, r.broken_at) for r in records.record_book(box, ("points",)).collect())
    beaten = found[0][3]
    assert found == [(1, 30, None, beaten), (2, 30, None, beaten), (4, 41, 30, None)]
    assert beaten is not None
    assert records.record_book(_box(spark, [])).count() == 0


def test_roster_runs_end_with_gaps_and_new_numbers(spark):
    days = [dt.date(2020, m, 1) for m in range(1, 7)]
    entries = [
        (1, days[0], 5, "7", None), (2, days[1], 5, "7", None),
        (3, days[3], 5, "7", None),  # missing from the third list
        (4, days[4], 5, "8", None), (5, days[4], 5, "07", None),  # entered twice
        *[(10 + i, d, 6, None, "G") for i, d in enumerate(days[:5])],
    ]
    table = spark.createDataFrame(
        [(e, d, 2020, 1, p, j, pos) for e, d, p, j, pos in entries],
        "entry_id long, snapshot_date date, season int, team_id long, personId long, jersey string, position string",
    )
    found = sorted((r.personId, r.valid_from, r.valid_to, r.jersey, r.snapshots) for r in rosters.membership_spells(table).collect())
    assert found == [
        (5, days[0], days[2], "7", 2), (5, days[3], days[4], "7", 1), (5, days[4], None, "07", 1), (6, days[0], None, None, 5),
    ]


def test_games_while_listed_and_not(spark):
    def line(game, person, tip):
        return {"gameId": GAME + game, "personId": person, "gameDate": tip, "playerteamCity": "Elmton"}

    box = _box(
        spark,
        [
            line(1, 5, "2020-12-31T23:30:00-05:00"),  # before the first list, by the local date
            line(2, 5, "2021-01-01T19:00:00-05:00"),
            line(3, 5, "2021-02-03T19:00:00-05:00"),  # the latest list lacks them
            line(4, 5, "soon"),
            line(5, 5, "2021-02-04T19:00:00-05:00") | {"playerteamCity": "elmton"},
        ],
    )
    lists = spark.createDataFrame(
        [(1, dt.date(2021, 1, 1), 2020, 1, 5), (2, dt.date(2021, 2, 1), 2020, 1, 6), (3, dt.date(2021, 2, 1), 2020, 1, 6)],
        "entry_id long, snapshot_date date, season int, team_id long, personId long",
    )
    teams = spark.createDataFrame([(1, "Elmton")], "team_id long, city string")
    assert sorted(tuple(r) for r in rosters.reconcile(box, lists, teams).collect()) == [
        (5, 2020, 1, 4, 1, 1, 2, 1), (6, 2020, 1, 0, 0, 0, 0, 1),
    ]


def test_groups_count_lost_games_and_stop_at_five(spark):
    lines = [{"gameId": GAME + g, "personId": p, "win": g < 2} for g in range(3) for p in range(1, 7)]
    lines += [{"gameId": GAME + 9, "personId": p, "home": p == 1} for p in (1, 2)]  # opponents are no group
    found = player_groups.frequent_groups(_box(spark, lines), min_wins=2).collect()
    assert len(found) == sum(math.comb(6, k) for k in range(2, 6))
    assert {(r.games, r.wins) for r in found} == {(3, 2)}
    assert player_groups.frequent_groups(_box(spark, lines), min_wins=3).count() == 0


def _tails(x):
    return np.bincount(x)[::-1].cumsum()[::-1][1:]


@pytest.mark.parametrize("a,b,players,most", [(20, 25, 300, 900), (3, 7, 40, 60), (0.2, 0.3, 50, 20), (400, 100, 400, 700)])
def test_prior_is_likelier_than_those_around_it(a, b, players, most):
    rng = np.random.default_rng(1)
    n = rng.integers(1, most, players)
    m = rng.binomial(n, rng.beta(a, b, players))

    def likelihood(mean, weight):
        a, b = mean * weight, (1 - mean) * weight
        g = math.lgamma
        return sum(g(a + x) - g(a) + g(b + y - x) - g(b) - g(weight + y) + g(weight) for x, y in zip(m, n))

    mean, weight = shooting.likeliest_prior(_tails(m), _tails(n - m), _tails(n))
    best = likelihood(mean, weight)
    around = [(i, j) for i in (0.99, 1, 1.01) for j in (0.5, 0.97, 1, 1.03, 2) if (i, j) != (1, 1)]
    assert all(best > likelihood(mean * i, weight * j) for i, j in around)


@pytest.mark.parametrize(
    "made,attempts,estimates",
    [
        ([2, 2], [4, 4], [0.5, 0.5]),  # no spread beyond chance: everybody shoots like the league
        ([0, 1, 1], [1, 1, 1], [2 / 3] * 3),  # single shots tell nothing about the spread
        ([0, 5, 5], [5, 5, 5], [0, 1, 1]),  # all or nothing: everybody as they shot
        ([0, 0], [3, 4], [0, 0]),
        ([4], [4], [1]),
    ],
)
def test_estimates_without_a_likeliest_prior(spark, made, attempts, estimates):
    lines = [
        {"gameId": GAME + 1, "personId": i + 1, "freeThrowsMade": m, "freeThrowsAttempted": n}
        for i, (m, n) in enumerate(zip(made, attempts))
    ]
    lines.append({"gameId": GAME + 1, "personId": 99, "freeThrowsMade": 3, "freeThrowsAttempted": 2})  # not credible
    found = sorted(shooting.estimate_shooting(_box(spark, lines)).collect(), key=lambda r: r.personId)
    assert [r.shot for r in found] == ["FT"] * len(made)
    assert [r.estimate for r in found] == pytest.approx(estimates, rel=0.001, abs=1e-9)


def test_estimates_lie_between_player_and_league(spark, odd_dir):
    found = shooting.shooting_estimates(spark, odd_dir).toPandas()
    assert not found.duplicated(["season", "personId", "shot"]).any()
    assert found["estimate"].between(0, 1).all()
    for _, rows in found.groupby(["season", "shot"]):
        assert rows["estimate"].std(ddof=0) <= rows["percentage"].std(ddof=0) + 1e-12
