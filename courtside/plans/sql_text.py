"""Shared pieces of the DuckDB SQL that states what the queries return.

These fragments build the SQL kept beside each query's code; the
tests run that SQL on DuckDB over the same Parquet files and compare.
"""

from __future__ import annotations

from courtside.functions.metrics import TEAM_METRICS


def utc_of_tipoff(c: str) -> str:
    """UTC instant of an ISO tip-off text 'YYYY-MM-DDTHH:MM:SS+HH:MM'."""
    return (
        f"(CAST(substr({c}, 1, 19) AS TIMESTAMP) - to_minutes("
        f"(CASE WHEN substr({c}, 20, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({c}, 21, 2) AS BIGINT) * 60 + CAST(substr({c}, 24, 2) AS BIGINT))))"
    )


def tipoff_parses(c: str) -> str:
    return f"regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{2}}:\\d{{2}}')"


def game_season(c: str) -> str:
    """Season start year encoded in a game id."""
    return f"CAST(2000 + ({c} // 100000000000) % 100 AS INTEGER)"


def game_type(c: str) -> str:
    return f"({c} // 10000000000000)"


CURRENT_BOX_SCORES = (
    "SELECT * FROM player_statistics "
    "QUALIFY row_number() OVER (PARTITION BY gameId, personId, home ORDER BY loaded_at DESC) = 1"
)
CURRENT_GAMES = (
    "SELECT * FROM games_detail "
    "QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1"
)

# current box-score rows of real players with season and regular flag
CURRENT_LINES = (
    f"SELECT *, {game_season('gameId')} AS season, {game_type('gameId')} = 2 AS regular "
    f"FROM ({CURRENT_BOX_SCORES}) WHERE personId <> 0"
)
PLAYED = f"SELECT * FROM ({CURRENT_LINES}) WHERE points IS NOT NULL"
REGULAR_PLAYED = f"SELECT * FROM ({PLAYED}) WHERE regular"

# two team-games per finished current game
FINISHED_TEAM_GAMES = (
    "WITH g AS (SELECT * FROM (" + CURRENT_GAMES + ") "
    "WHERE wl_home IS NOT NULL AND pts_home IS NOT NULL AND pts_away IS NOT NULL) "
    "SELECT game_id, season_id, game_date, 'home' AS location, team_abbreviation_home AS team, "
    "team_abbreviation_away AS opponent, pts_home AS points_for, pts_away AS points_against, "
    "coalesce(wl_home = 'W', false) AS win FROM g "
    "UNION ALL "
    "SELECT game_id, season_id, game_date, 'away', team_abbreviation_away, team_abbreviation_home, "
    "pts_away, pts_home, coalesce(wl_away = 'W', false) FROM g"
)


def round_half_even_1(x: str) -> str:
    return f"(round_even(round(({x}) * 10, 6), 0) / 10 + 0.0)"


def round_half_up_1(x: str) -> str:
    return f"(round(CAST({x} AS DOUBLE), 1) + 0.0)"


def team_side_columns(side: str) -> str:
    other = "away" if side == "home" else "home"
    cols = [
        f"'{side}' AS game_location",
        f"wl_{side} AS win_loss",
        f"team_abbreviation_{side} AS team",
        f"team_name_{side} AS team_name",
        f"team_abbreviation_{other} AS opponent",
        f"team_name_{other} AS opponent_name",
    ]
    cols += [f"CAST({m}_{side} AS FLOAT) AS team_{m}" for m in TEAM_METRICS]
    cols += [f"CAST({m}_{other} AS FLOAT) AS opponent_{m}" for m in TEAM_METRICS]
    return ", ".join(cols)
