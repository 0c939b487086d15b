"""Team-game views of the game feed.

A game-feed row describes both sides of one game.  The team jobs look at it
from each side in turn: that side's columns become ``team*`` and
``win_loss`` and the other side's become ``opponent*``.  Both views are built
from a single scan by exploding a two-element array of structs, so the feed is
read once and the two rows of a game leave the scan together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.expressions import local_datetime
from courtside.functions.metrics import TEAM_METRICS, other_side

EXCLUDED_SEASON_TYPE = "Pre Season"
MIN_TEAM_SEASON = 2015


def side_struct(side: str, metrics: tuple[str, ...] = TEAM_METRICS) -> Column:
    """The columns of one side's view, with metrics in single precision."""
    opp = other_side(side)
    fields = [
        F.lit(side).alias("game_location"),
        F.col(f"wl_{side}").alias("win_loss"),
        F.col(f"team_abbreviation_{side}").alias("team"),
        F.col(f"team_name_{side}").alias("team_name"),
        F.col(f"team_abbreviation_{opp}").alias("opponent"),
        F.col(f"team_name_{opp}").alias("opponent_name"),
    ]
    fields += [F.col(f"{m}_{side}").cast("float").alias(f"team_{m}") for m in metrics]
    fields += [F.col(f"{m}_{opp}").cast("float").alias(f"opponent_{m}") for m in metrics]
    return F.struct(*fields)


def stack_sides(
    games: DataFrame, metrics: tuple[str, ...] = TEAM_METRICS, date_format: str | None = None
) -> DataFrame:
    """Two rows per game row, home view first; columns in team-game order."""
    return games.select(
        "game_id",
        "season_id",
        "season_type",
        local_datetime("game_date", date_format).alias("game_date"),
        F.inline(F.array(side_struct("home", metrics), side_struct("away", metrics))),
    )


def season_labels(games: DataFrame, date_format: str | None = None) -> DataFrame:
    """Per season_id, the latest calendar year of its game dates, as ``season``.

    Computed over every row of the feed (pre season included).  The result has
    one row per season_id; a league has a few dozen season ids, so it stays
    tiny however many games arrive.
    """
    return games.groupBy("season_id").agg(
        F.max(F.year(local_datetime("game_date", date_format))).alias("season")
    )


def team_games(
    games: DataFrame,
    metrics: tuple[str, ...] = TEAM_METRICS,
    min_season: int = MIN_TEAM_SEASON,
    excluded_season_type: str = EXCLUDED_SEASON_TYPE,
    date_format: str | None = None,
) -> DataFrame:
    """The stacked team-game table: kept game rows, both sides, with season label.

    Rows whose season_type is exactly ``excluded_season_type`` or null are
    dropped; other spellings stay.  The season label joins by season_id from
    a broadcast of the per-season_id aggregate.
    """
    kept = games.where(F.col("season_type") != F.lit(excluded_season_type))
    labels = season_labels(games, date_format)
    return (
        stack_sides(kept, metrics, date_format)
        .join(F.broadcast(labels), "season_id", "left")
        .where(F.col("season") >= min_season)
        .select(
            "game_id", "season_id", "season_type", "game_date", "game_location",
            "win_loss", "team", "team_name", "opponent", "opponent_name",
            *[f"team_{m}" for m in metrics],
            *[f"opponent_{m}" for m in metrics],
            "season",
        )
    )


def finished_team_games(current_games: DataFrame) -> DataFrame:
    """Two team-games per finished current game, with results and points.

    A game is finished when wl_home, pts_home and pts_away are all present.
    Columns: game_id, season_id, game_date (text), location, team, opponent,
    points_for, points_against, win.
    """
    finished = current_games.where(
        F.col("wl_home").isNotNull() & F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()
    )

    def side(s: str) -> Column:
        o = other_side(s)
        return F.struct(
            F.lit(s).alias("location"),
            F.col(f"team_abbreviation_{s}").alias("team"),
            F.col(f"team_abbreviation_{o}").alias("opponent"),
            F.col(f"pts_{s}").alias("points_for"),
            F.col(f"pts_{o}").alias("points_against"),
            (F.coalesce(F.col(f"wl_{s}") == F.lit("W"), F.lit(False))).alias("win"),
        )

    return finished.select(
        "game_id", "season_id", "game_date", F.inline(F.array(side("home"), side("away")))
    )
