"""Metric lists and rename maps that generate the season jobs' expressions.

They are plain arguments: a job given a different list aggregates those
columns instead, and fails before running if the input lacks one.
"""

from __future__ import annotations

# Box-score columns averaged by the player-season table, in output order, each
# mapped to its short output name.  The two true-shooting entries are derived
# per game before averaging (see ``true_shooting``).
PLAYER_METRICS: dict[str, str] = {
    "numMinutes": "MIN",
    "points": "PTS",
    "assists": "AST",
    "blocks": "BLK",
    "steals": "STL",
    "fieldGoalsAttempted": "FGA",
    "fieldGoalsMade": "FGM",
    "fieldGoalsPercentage": "FG_PCT",
    "threePointersAttempted": "FG3A",
    "threePointersMade": "FG3M",
    "threePointersPercentage": "FG3_PCT",
    "freeThrowsAttempted": "FTA",
    "freeThrowsMade": "FTM",
    "freeThrowsPercentage": "FT_PCT",
    "trueShootingAttempts": "TSA",
    "trueShootingPercentage": "TS_PCT",
    "reboundsDefensive": "DREB",
    "reboundsOffensive": "OREB",
    "reboundsTotal": "REB",
    "foulsPersonal": "PF",
    "turnovers": "TO",
    "plusMinusPoints": "PLUS_MINUS",
}

# Per-game metrics derived from other box-score columns rather than read.
DERIVED_PLAYER_METRICS = ("trueShootingAttempts", "trueShootingPercentage")

# Box-score metrics as delivered.
RAW_PLAYER_METRICS = tuple(m for m in PLAYER_METRICS if m not in DERIVED_PLAYER_METRICS)

# Free-throw weight in true-shooting attempts (FGA + 0.44 * FTA).
FREE_THROW_WEIGHT = 0.44

# Grouping of the player-season table.
PLAYER_SEASON_KEYS = ("season", "firstName", "lastName", "personId", "gameType")

# Team metrics of the game feed; each exists as <metric>_home and <metric>_away.
TEAM_METRICS: tuple[str, ...] = (
    "pts", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct",
    "ftm", "fta", "ft_pct", "oreb", "dreb", "reb", "ast",
)

# Descriptive game-feed columns taken from one side of a game; each exists as
# <column>_home and <column>_away.
TEAM_SIDE_COLUMNS = {"wl": "win_loss", "team_abbreviation": "team", "team_name": "team_name"}

SIDES = ("home", "away")

TEAM_SEASON_KEYS = ("season_id", "team", "team_name", "season")


def other_side(side: str) -> str:
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}, got {side!r}")
    return "away" if side == "home" else "home"


def required_box_score_columns(metrics: dict[str, str] = PLAYER_METRICS) -> list[str]:
    """Raw player_statistics columns the player-season job reads."""
    raw = [m for m in metrics if m not in DERIVED_PLAYER_METRICS]
    extra = ["fieldGoalsAttempted", "freeThrowsAttempted", "points"]
    cols = ["gameId", "personId", "gameDate", "firstName", "lastName", "gameType"]
    for c in raw + extra:
        if c not in cols:
            cols.append(c)
    return cols


def required_game_columns(metrics: tuple[str, ...] = TEAM_METRICS) -> list[str]:
    """Raw games_detail columns the team-season job reads."""
    cols = ["game_id", "season_id", "season_type", "game_date"]
    for side in SIDES:
        cols += [f"{c}_{side}" for c in TEAM_SIDE_COLUMNS]
        cols += [f"{m}_{side}" for m in metrics]
    return cols
