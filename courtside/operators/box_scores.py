"""Per-game player rows: true shooting, renamed metrics and the game's season."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.expressions import (
    REGULAR_SEASON_DIGIT,
    game_type_digit,
    instant,
    local_datetime,
    null_if_zero_ratio,
    ratio,
    start_year_of_game,
)
from courtside.functions.metrics import FREE_THROW_WEIGHT, PLAYER_METRICS

MIN_PLAYER_YEAR = 2014
TEAM_TOTALS_ID = 0


ON_ZERO = ("ieee", "null")


def true_shooting(box: DataFrame, weight: float = FREE_THROW_WEIGHT, on_zero: str = "ieee") -> DataFrame:
    """Add trueShootingAttempts = FGA + weight * FTA and trueShootingPercentage.

    The percentage is points / (2 * attempts), unclamped.  With zero attempts
    it is NaN for 0/0 and an infinity for x/0 (``on_zero="ieee"``, see
    ``ratio``), which makes a season mean NaN or infinite; ``on_zero="null"``
    leaves it null instead, so means skip such games.
    """
    if on_zero not in ON_ZERO:
        raise ValueError(f"on_zero must be one of {ON_ZERO}, got {on_zero!r}")
    attempts = F.col("fieldGoalsAttempted") + F.lit(weight) * F.col("freeThrowsAttempted")
    points = F.col("points").cast("double")
    pct = ratio(points, 2 * attempts) if on_zero == "ieee" else null_if_zero_ratio(points, 2 * attempts)
    return box.withColumns({"trueShootingAttempts": attempts, "trueShootingPercentage": pct})


def from_year(box: DataFrame, min_year: int = MIN_PLAYER_YEAR, fmt: str | None = None) -> DataFrame:
    """Keep rows whose tip-off, read with its offset and taken in UTC, is in min_year or later.

    Text tip-offs are parsed per row.  A feed that stores tip-offs typed (an
    instant or a date) is compared with a literal instead, which the Parquet
    reader can use to skip row groups.
    """
    kind = box.schema["gameDate"].dataType
    if isinstance(kind, T.TimestampType):
        start = dt.datetime(min_year, 1, 1, tzinfo=dt.timezone.utc)
        return box.where(F.col("gameDate") >= F.lit(start))
    if isinstance(kind, T.DateType):
        return box.where(F.col("gameDate") >= F.lit(dt.date(min_year, 1, 1)))
    return box.where(F.year(instant("gameDate", fmt)) >= min_year)


def rename_metrics(box: DataFrame, metrics: dict[str, str] = PLAYER_METRICS) -> DataFrame:
    """One projection that renames each metric; other columns pass through.

    A missing metric column or a rename onto an existing column fails here,
    before anything runs.
    """
    missing = [c for c in metrics if c not in box.columns]
    if missing:
        raise ValueError(f"box scores lack metric columns: {', '.join(missing)}")
    targets = list(metrics.values())
    clash = [t for t in targets if t in box.columns and t not in metrics]
    if clash or len(set(targets)) != len(targets):
        raise ValueError(f"metric names collide: {clash or targets}")
    return box.select(*[F.col(c).alias(metrics.get(c, c)) for c in box.columns])


def game_season_scope(games: DataFrame, fmt: str | None = None) -> DataFrame:
    """Per (season_id, game_id), the latest calendar year of game_date as ``season``.

    Partial aggregation collapses repeated deliveries of a game map-side, so a
    game delivered many times never forms a hot shuffle group.
    """
    rows = games.select("season_id", "game_id", F.year(local_datetime("game_date", fmt)).alias("_year"))
    return rows.groupBy("season_id", "game_id").agg(F.max("_year").alias("season"))


def join_game_scope(box: DataFrame, scope: DataFrame) -> DataFrame:
    """Inner join of box scores to the game scope on gameId = game_id.

    A game listed under two season ids matches twice, so its rows count
    twice, as in the season table's definition.  When the box scores already
    carry ``season``, theirs is kept.
    """
    right = scope.select("game_id", "season")
    if "season" in box.columns:
        right = right.drop("season")
    return box.join(right, box["gameId"] == right["game_id"], "inner").drop("game_id")


def season_of_game(box: DataFrame) -> DataFrame:
    """Add ``season`` (start year from the game id) and ``regular`` (regular-season flag)."""
    return box.withColumns(
        {
            "season": start_year_of_game("gameId"),
            "regular": game_type_digit("gameId") == REGULAR_SEASON_DIGIT,
        }
    )


def played(box: DataFrame) -> DataFrame:
    """Rows of people who played: not the team-totals id and points present."""
    return box.where((F.col("personId") != TEAM_TOTALS_ID) & F.col("points").isNotNull())
