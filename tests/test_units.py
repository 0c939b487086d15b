"""Small hand-built cases: worked examples of each step and edge cases.

All names and numbers below are made up for the tests.
"""

from __future__ import annotations

import math

import pytest

from courtside.operators.box_scores import true_shooting
from courtside.operators.team_games import team_games

SIX = {
    "points": "PTS",
    "rebounds": "REB",
    "fieldGoalsAttempted": "FGA",
    "freeThrowsAttempted": "FTA",
    "trueShootingAttempts": "TSA",
    "trueShootingPercentage": "TS_PCT",
}


def test_true_shooting(spark):
    df = spark.createDataFrame([(10, 5, 2), (20, 8, 4), (0, 0, 0), (3, 0, 0)], "points long, fieldGoalsAttempted long, freeThrowsAttempted long")
    rows = true_shooting(df).collect()
    assert rows[0].trueShootingAttempts == pytest.approx(5.88)
    assert rows[0].trueShootingPercentage == pytest.approx(10 / 11.76)
    assert rows[1].trueShootingPercentage == pytest.approx(20 / 19.52)
    assert math.isnan(rows[2].trueShootingPercentage)
    assert math.isinf(rows[3].trueShootingPercentage)


def _box(spark, rows):
    return spark.createDataFrame(
        rows,
        "gameId long, gameDate string, firstName string, lastName string, personId long, gameType string, "
        "points long, rebounds long, fieldGoalsAttempted long, freeThrowsAttempted long",
    )


def _scope_games(spark, rows):
    return spark.createDataFrame(rows, "game_id long, season_id long, game_date string")


def _games(spark, rows):
    return spark.createDataFrame(
        rows,
        "game_id long, season_id long, season_type string, game_date string, "
        "team_abbreviation_home string, team_name_home string, wl_home string, pts_home double, "
        "team_abbreviation_away string, team_name_away string, wl_away string, pts_away double",
    )


def test_team_views_mirror_and_filter(spark):
    games = _games(
        spark,
        [
            (50, 42017, "Playoffs", "2018-05-20 00:00:00", "RVN", "Ravens", "L", 87.0, "OWL", "Owls", "W", 121.0),
            (51, 12017, "Pre Season", "2018-05-02 00:00:00", "OWL", "Owls", "L", 64.0, "RVN", "Ravens", "W", 66.0),
            (52, 42017, None, "2018-05-21 00:00:00", "RVN", "Ravens", "W", 99.0, "OWL", "Owls", "L", 98.0),
            (53, 22009, "Regular Season", "2010-02-14 00:00:00", "OWL", "Owls", "W", 77.0, "RVN", "Ravens", "L", 70.0),
        ],
    )
    rows = team_games(games, ("pts",)).orderBy("game_location").collect()
    assert [(r.game_id, r.game_location, r.team, r.opponent, r.team_pts, r.opponent_pts, r.win_loss, r.season) for r in rows] == [
        (50, "away", "OWL", "RVN", 121.0, 87.0, "W", 2018),
        (50, "home", "RVN", "OWL", 87.0, 121.0, "L", 2018),
    ]


def test_cluster_settings_scale_with_input():
    from courtside.session import cluster_settings

    small = cluster_settings(10 * 1024**2, executor_cores=8)
    huge = cluster_settings(100 * 1024**4, executor_cores=4000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(huge["spark.sql.shuffle.partitions"]) == 409600
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_unknown_side_fails_before_running():
    from courtside.operators.team_games import side_struct

    with pytest.raises(ValueError):
        side_struct("neutral")


def test_typed_tipoff_cutoff_reaches_the_scan(spark, scratch):
    import datetime as dt
    import os

    from courtside.operators.box_scores import from_year

    path = os.path.join(scratch, "typed-tipoff")
    rows = [
        (1, dt.datetime(2013, 12, 31, 23, 0, tzinfo=dt.timezone.utc)),
        (2, dt.datetime(2014, 1, 1, 0, 0, tzinfo=dt.timezone.utc)),
    ]
    spark.createDataFrame(rows, "gameId long, gameDate timestamp").write.mode("overwrite").parquet(path)
    kept = from_year(spark.read.parquet(path))
    assert [r.gameId for r in kept.collect()] == [2]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(gameDate" in plan


def test_four_factors_on_one_game(spark):
    import datetime as dt

    from courtside.plans.team_reports import four_factors

    t0 = dt.datetime(2020, 1, 2, tzinfo=dt.timezone.utc)
    # one made-up finished game and its two team-totals rows
    cols = {
        "game_id": 1, "season_id": 22019, "game_date": "2020-01-01 00:00:00", "loaded_at": t0,
        "team_abbreviation_home": "AAA", "team_abbreviation_away": "BBB", "wl_home": "W", "wl_away": "L",
        "pts_home": 100.0, "pts_away": 90.0,
        "fgm_home": 40.0, "fga_home": 80.0, "fg3m_home": 10.0, "fta_home": 20.0, "ftm_home": 10.0,
        "oreb_home": 10.0, "dreb_home": 30.0,
        "fgm_away": 35.0, "fga_away": 85.0, "fg3m_away": 8.0, "fta_away": 10.0, "ftm_away": 12.0,
        "oreb_away": 15.0, "dreb_away": 40.0,
    }
    games = spark.createDataFrame([tuple(cols.values())], list(cols))
    box = spark.createDataFrame(
        [(1, 0, True, 12, t0), (1, 0, False, 15, t0)],
        "gameId long, personId long, home boolean, turnovers long, loaded_at timestamp",
    )
    got = {r.team: r for r in four_factors(games, box).collect()}
    a = got["AAA"]
    assert a.efg_pct == pytest.approx((40 + 0.5 * 10) / 80)
    assert a.tov_pct == pytest.approx(12 / (80 + 0.44 * 20 + 12))
    assert a.orb_pct == pytest.approx(10 / (10 + 40))
    assert a.ft_rate == pytest.approx(10 / 80)
    assert a.opp_efg_pct == pytest.approx(got["BBB"].efg_pct)
    assert a.opp_tov_pct == pytest.approx(got["BBB"].tov_pct)


def test_tasks_keep_their_size_as_tables_grow(spark):
    from courtside.session import LARGEST_PARTS, TASK_INPUT_BYTES, size_tasks

    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", "12")
    own.conf.set(LARGEST_PARTS[0], "8m")
    size_tasks(own, 10 * TASK_INPUT_BYTES)
    assert own.conf.get("spark.sql.shuffle.partitions") == "12"
    size_tasks(own, 500 * TASK_INPUT_BYTES)
    assert own.conf.get("spark.sql.shuffle.partitions") == "500"
    assert [own.conf.get(key) for key in LARGEST_PARTS] == ["8m", str(TASK_INPUT_BYTES)]
