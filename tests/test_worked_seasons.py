"""Season reports on a few rows with ties and gaps, with results worked out by hand.

All teams, players and figures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from courtside.plans import player_reports, reports, team_reports


def rows_of(df) -> list[tuple]:
    return list(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def team_seasons(spark):
    return spark.createDataFrame(
        [
            (22020, 2021, "OAK", "Owls", 0, 3, 3, 95.0, 104.25),
            (22020, 2021, "YEW", "Yaks", 2, 0, 2, 100.25, 89.75),
            (22020, 2021, "ELM", "Foxes", 2, 1, 3, 100.25, 98.0),
            (22019, 2020, "ELM", "Foxes", 1, 0, 1, 100.0, 90.0),
            (22019, 2020, "OAK", "Owls", 0, 1, 1, None, None),
            (12020, None, "ELM", "Foxes", 0, 1, 1, 90.0, 95.0),
        ],
        "season_id long, season int, team string, team_name string, wins long, losses long, total_games long, "
        "team_pts float, opponent_pts float",
    ).coalesce(1)


@pytest.fixture(scope="module")
def lines(spark):
    foxes, owls = ("Elm", "Foxes"), ("Oak", "Owls")
    first, second, third = (f"2020-12-{day}T19:00:00-05:00" for day in ("01", "05", "09"))
    return spark.createDataFrame(
        [
            (1, 2020, 11, True, 10, 4, 2, 20.0, *foxes, first),
            (1, 2020, 12, True, 20, 6, None, 40.0, *foxes, second),
            # traded; the minutes are missing
            (1, 2020, 13, True, 30, 2, 4, None, *owls, third),
            (2, 2020, 11, True, 15, 0, 3, 30.0, *owls, first),
            (3, 2020, 11, True, 15, 1, 1, 10.0, *foxes, first),
            # did not play
            (4, 2020, 12, True, None, None, None, None, *owls, second),
            # not a regular-season game
            (3, 2020, 14, False, 50, 9, 9, 40.0, *foxes, third),
        ],
        "personId long, season int, gameId long, regular boolean, points long, reboundsTotal long, assists long, "
        "numMinutes double, playerteamCity string, playerteamName string, gameDate string",
    )


def test_dashboard_headlines(team_seasons):
    assert rows_of(reports.summarize_league(team_seasons)) == [(3, 2, 2021)]
    assert rows_of(reports.list_seasons(team_seasons)) == [(2021,), (2020,)]
    assert rows_of(reports.ppg_trend(team_seasons)) == [(None, 90.0), (2020, 100.0), (2021, 98.5)]


def test_standings_break_ties_by_team_and_round_away_from_zero(team_seasons):
    assert rows_of(reports.standings(team_seasons, "2021")) == [
        ("Foxes", 2021, 2, 1, 3, 66.7, 100.3, 98.0, 2.3),
        ("Yaks", 2021, 2, 0, 2, 100.0, 100.3, 89.8, 10.5),
        ("Owls", 2021, 0, 3, 3, 0.0, 95.0, 104.3, -9.3),
    ]


def test_equal_teams_share_a_rank(team_seasons):
    assert sorted(rows_of(team_reports.metric_ranks(team_seasons.where("season_id > 20000")))) == [
        (22019, "ELM", "Foxes", 1, 1, 1),
        (22019, "OAK", "Owls", 2, 2, 2),
        (22020, "ELM", "Foxes", 1, 2, 2),
        (22020, "OAK", "Owls", 3, 3, 3),
        (22020, "YEW", "Yaks", 1, 1, 1),
    ]


def test_rates_need_minutes(lines):
    assert sorted(rows_of(player_reports.per36(lines, min_minutes=30))) == [
        (1, 2020, 60.0, 18.0, 6.0, 1.2),
        (2, 2020, 30.0, 18.0, 0.0, 3.6),
    ]


def test_spread_and_place_among_players(lines):
    assert rows_of(player_reports.consistency(lines, min_games=2)) == [(1, 2020, 3, 20.0, 10.0, 0.5)]
    assert sorted(rows_of(player_reports.season_percentiles(lines, min_games=1))) == [
        (1, 2020, 20.0, 1.0),
        (2, 2020, 15.0, 0.0),
        (3, 2020, 15.0, 0.0),
    ]


def test_traded_players_have_a_line_for_each_team(lines):
    assert sorted(rows_of(player_reports.team_splits(lines))) == [
        (1, 2020, "Elm Foxes", 2, 15.0, 5.0, 1.0, 2),
        (1, 2020, "Oak Owls", 1, 30.0, 2.0, 4.0, 2),
        (2, 2020, "Oak Owls", 1, 15.0, 0.0, 3.0, 1),
        (3, 2020, "Elm Foxes", 1, 15.0, 1.0, 1.0, 1),
    ]


def test_age_follows_the_local_date(spark, lines):
    """The second game ends the eve of a birthday, though in UTC the day has come."""
    born = [(1, dt.date(2000, 12, 6)), (2, dt.date(2001, 12, 2))]
    players = spark.createDataFrame(born, "personId long, birthdate date")
    assert sorted(rows_of(player_reports.age_profile(lines, players))) == [
        (18, 1, 1, 15.0),
        (19, 1, 2, 15.0),
        (20, 1, 1, 30.0),
    ]


def test_form_and_percentiles(spark):
    games = spark.createDataFrame(
        [
            (1, "ELM", 22020, True, "2020-12-01 00:00:00", 100.0),
            (2, "ELM", 22020, False, "2020-12-02 00:00:00", 80.0),
            (3, "ELM", 22020, True, "2020-12-04 00:00:00", 100.0),
            (4, "ELM", 22020, True, "2020-12-05 00:00:00", 120.0),
            (1, "OAK", 22020, False, "2020-12-01 00:00:00", 90.0),
        ],
        "game_id long, team string, season_id long, win boolean, game_date string, points_for double",
    )
    assert sorted(rows_of(team_reports.rolling_form(games, games=2))) == [
        (1, "ELM", 22020, 0, 0),
        (1, "OAK", 22020, 0, 0),
        (2, "ELM", 22020, 1, 1),
        (3, "ELM", 22020, 2, 1),
        (4, "ELM", 22020, 2, 1),
    ]
    assert rows_of(team_reports.scoring_percentiles(games)) == [(22020, 5, 80.0, 100.0, 120.0, 120.0)]
