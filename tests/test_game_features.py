"""Pre-game features against their SQL, and on games worked out by hand.

The teams and results are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from courtside.plans import game_features
from tests.compare import assert_same


@pytest.mark.parametrize("size", ["odd_dir", "small_dir"])
def test_matches_sql(spark, request, size):
    folder = request.getfixturevalue(size)
    assert_same(game_features.pregame_features(spark, folder), game_features.PREGAME_FEATURES_SQL, folder)


def test_only_earlier_days_count(spark):
    games = spark.createDataFrame(
        [
            (1, 22020, "2021-01-01 00:00:00", "ELM", "OAK", "W", 100.0, 90.0),
            # two games of one pair on one day
            (2, 22020, "2021-01-03 00:00:00", "OAK", "ELM", "W", 95.0, 91.0),
            (3, 22020, "2021-01-03 00:00:00", "OAK", "ELM", None, None, None),
            # another season id
            (4, 42020, "2021-01-07 00:00:00", "ELM", "OAK", "L", 80.0, 81.0),
            (5, 22020, None, "ELM", "OAK", "W", 99.0, 10.0),
        ],
        "game_id long, season_id long, game_date string, team_abbreviation_home string, team_abbreviation_away string, "
        "wl_home string, pts_home double, pts_away double",
    )
    found = game_features.features(game_features.dated_games(games))
    third = dt.date(2021, 1, 3)
    before = (1, 0.0, -10.0, 2, 1, 1.0, 10.0, 2, 1, 0)
    assert sorted(map(tuple, found.collect())) == [
        (1, 22020, dt.date(2021, 1, 1), "ELM", "OAK", 0, None, None, None, 0, None, None, None, 0, 0, True),
        (2, 22020, third, "OAK", "ELM", *before, True),
        (3, 22020, third, "OAK", "ELM", *before, None),
        (4, 42020, dt.date(2021, 1, 7), "ELM", "OAK", 0, None, None, 4, 0, None, None, 4, 2, 1, False),
    ]
