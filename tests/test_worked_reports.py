"""Reports on a handful of games, with results worked out by hand.

All teams, players and figures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from courtside.operators.team_games import finished_team_games
from courtside.plans import player_reports, team_reports

FIRST, SECOND, THIRD = (dt.datetime(2021, 1, day) for day in (1, 2, 3))


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def team_games(spark):
    games = spark.createDataFrame(
        [
            # corrected by the next delivery
            (1, 22020, "2020-12-01 00:00:00", "ELM", "OAK", "L", "W", 90.0, 96.0, FIRST),
            (1, 22020, "2020-12-01 00:00:00", "ELM", "OAK", "W", "L", 100.0, 96.0, SECOND),
            (2, 22020, "2020-12-02 00:00:00", "OAK", "ELM", "L", "W", 90.0, 110.0, FIRST),
            # the away result is missing
            (3, 22020, "2020-12-04 00:00:00", "ELM", "YEW", "L", None, 80.0, 100.0, FIRST),
            (4, 22020, "2020-12-05 00:00:00", "YEW", "OAK", "W", "L", 101.0, 99.0, FIRST),
            # not finished
            (5, 22020, "2020-12-06 00:00:00", "ELM", "OAK", None, None, None, None, FIRST),
        ],
        "game_id long, season_id long, game_date string, team_abbreviation_home string, team_abbreviation_away string, "
        "wl_home string, wl_away string, pts_home double, pts_away double, loaded_at timestamp",
    )
    return finished_team_games(team_reports.current_games(games)).cache()


def test_records_of_a_pair_mirror_each_other(team_games):
    assert rows_of(team_reports.pair_records(team_games)) == [
        (22020, "ELM", "OAK", 2, 2, 0, 210, 186),
        (22020, "ELM", "YEW", 1, 0, 1, 80, 100),
        (22020, "OAK", "ELM", 2, 0, 2, 186, 210),
        (22020, "OAK", "YEW", 1, 0, 1, 99, 101),
        (22020, "YEW", "ELM", 1, 1, 0, 100, 80),
        (22020, "YEW", "OAK", 1, 1, 0, 101, 99),
    ]


def test_streaks(team_games):
    assert rows_of(team_reports.streaks(team_games)) == [
        (22020, "ELM", 3, 2, 1),
        (22020, "OAK", 3, 0, 3),
        (22020, "YEW", 2, 1, 1),
    ]


def test_second_nights(team_games):
    assert rows_of(team_reports.back_to_back(team_games)) == [
        (22020, "ELM", 1, 1, 2, 1),
        (22020, "OAK", 1, 0, 2, 0),
        (22020, "YEW", 1, 1, 1, 0),
    ]


def test_close_games(team_games):
    assert rows_of(team_reports.close_games(team_games)) == [
        (22020, "ELM", 1, 1, 1.0),
        (22020, "OAK", 2, 0, 0.0),
        (22020, "YEW", 1, 1, 1.0),
    ]


def test_home_and_away(team_games):
    found = rows_of(team_reports.splits(team_games.where("team = 'ELM'")))
    assert found == [(22020, "ELM", "away", 1, 1, 0, 110.0, 90.0), (22020, "ELM", "home", 2, 1, 1, 90.0, 98.0)]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        [
            (1, 2020, 11, True, 10, 10, 10, None, 0),
            (1, 2020, 12, True, 20, 9, 10, None, None),
            (1, 2021, 21, True, 9, 12, 3, 1, 1),
            (2, 2020, 11, True, 15, 0, 4, 0, 0),
            # did not play
            (2, 2020, 12, True, None, None, None, None, None),
            # not a regular-season game
            (2, 2020, 13, False, 50, 50, 50, 0, 0),
        ],
        "personId long, season int, gameId long, regular boolean, points long, reboundsTotal long, assists long, "
        "steals long, blocks long",
    )


def test_double_doubles(lines):
    assert rows_of(player_reports.count_double_doubles(lines)) == [(1, 2020, 2, 2, 1), (1, 2021, 1, 0, 0), (2, 2020, 1, 0, 0)]


def test_leaders_keep_ties(lines):
    assert rows_of(player_reports.leaders(lines, min_games=1, top=1).where("season = 2020")) == [
        (2020, "assists", 1, 1, 2, 10.0),
        (2020, "points", 1, 1, 2, 15.0),
        (2020, "points", 2, 1, 1, 15.0),
        (2020, "rebounds", 1, 1, 2, 9.5),
    ]


def test_careers_and_first_seasons(lines):
    assert rows_of(player_reports.career_totals(lines)) == [
        (1, 3, 2, 2020, 2021, 39, 31, 23, 13.0),
        (2, 1, 1, 2020, 2020, 15, 0, 4, 15.0),
    ]
    assert rows_of(player_reports.rookies(lines)) == [(1, 2020, 2, 15.0), (2, 2020, 1, 15.0)]


def test_rates_against_both_teams(spark):
    game = 22_000_000_000_001
    line = player_reports.ADVANCED_INPUTS.values()
    values = [
        # minutes, FGA, FGM, FG3A, FTA, TO, AST, BLK, OREB, DREB
        (5, True, 24.0, 10, 4, 2, 0, 2, 6, 1, 1, 5),
        (0, True, 240.0, 80, 40, 30, 0, 16, 20, 4, 10, 30),
        (0, False, 240.0, 90, 35, 40, 0, 10, 20, 4, 20, 40),
    ]
    rows = [(game, 8, FIRST, *v) for v in values]
    names = ["gameId", "points", "loaded_at", "personId", "home", *line]
    found = player_reports.advanced_stats(spark.createDataFrame(rows, names)).first()
    # half of the game on court
    assert found.games == 1 and found.minutes == 24.0
    assert found.usage_pct == pytest.approx(100 * 12 / (0.5 * 96))
    assert found.ast_pct == pytest.approx(100 * 6 / (0.5 * 40 - 4))
    assert found.oreb_pct == pytest.approx(100 * 1 / (0.5 * 50))
    assert found.dreb_pct == pytest.approx(100 * 5 / (0.5 * 50))
    assert found.blk_pct == pytest.approx(100 * 1 / (0.5 * 50))
    assert found.tov_pct == pytest.approx(100 * 2 / 12)
