"""Raw inputs: the game-result feed, the box-score feed, two reference lists and dated rosters.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files).  The season jobs read each dataset by
its own schema and check the columns they need before planning anything; the
ingest and streaming jobs read with the declared schemas below and reject a
dataset whose columns or types differ.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from courtside.operators.merge import stored_bytes
from courtside.session import size_tasks

GAMES = "games_detail"
BOX_SCORES = "player_statistics"
PLAYERS = "players"
TEAMS = "teams"
ROSTERS = "rosters"


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table by the schema stored in its Parquet footers."""
    path = table_path(source_dir, table)
    size_tasks(spark, stored_bytes(spark, path))
    return spark.read.parquet(path)


def read_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, GAMES)


def read_box_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, BOX_SCORES)


def read_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, PLAYERS)


def read_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, TEAMS)


def read_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, ROSTERS)


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    """Fail before any job runs when ``df`` lacks one of ``columns`` (exact names)."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


_GAME_METRICS = (
    "pts", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct",
    "ftm", "fta", "ft_pct", "oreb", "dreb", "reb", "ast",
)


def _side(side: str) -> list[T.StructField]:
    return [
        T.StructField(f"team_id_{side}", T.LongType()),
        T.StructField(f"team_abbreviation_{side}", T.StringType()),
        T.StructField(f"team_name_{side}", T.StringType()),
        T.StructField(f"wl_{side}", T.StringType()),
    ]


# Declared schema of a game-result delivery, in file order.
GAMES_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("season_id", T.LongType()),
        T.StructField("season_type", T.StringType()),
        T.StructField("game_date", T.StringType()),
        T.StructField("matchup_home", T.StringType()),
        *_side("home"),
        *_side("away"),
        T.StructField("game_minutes", T.LongType()),
        *[T.StructField(f"{m}_home", T.DoubleType()) for m in _GAME_METRICS],
        *[T.StructField(f"{m}_away", T.DoubleType()) for m in _GAME_METRICS],
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

_BOX_LONG = (
    "points", "assists", "blocks", "steals", "fieldGoalsAttempted", "fieldGoalsMade",
)

# Declared schema of a box-score delivery, in file order.
BOX_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("gameId", T.LongType()),
        T.StructField("personId", T.LongType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("gameDate", T.StringType()),
        T.StructField("playerteamCity", T.StringType()),
        T.StructField("playerteamName", T.StringType()),
        T.StructField("opponentteamCity", T.StringType()),
        T.StructField("opponentteamName", T.StringType()),
        T.StructField("gameType", T.StringType()),
        T.StructField("home", T.BooleanType()),
        T.StructField("win", T.BooleanType()),
        T.StructField("numMinutes", T.DoubleType()),
        *[T.StructField(c, T.LongType()) for c in _BOX_LONG],
        T.StructField("fieldGoalsPercentage", T.DoubleType()),
        T.StructField("threePointersAttempted", T.LongType()),
        T.StructField("threePointersMade", T.LongType()),
        T.StructField("threePointersPercentage", T.DoubleType()),
        T.StructField("freeThrowsAttempted", T.LongType()),
        T.StructField("freeThrowsMade", T.LongType()),
        T.StructField("freeThrowsPercentage", T.DoubleType()),
        T.StructField("reboundsDefensive", T.LongType()),
        T.StructField("reboundsOffensive", T.LongType()),
        T.StructField("reboundsTotal", T.LongType()),
        T.StructField("foulsPersonal", T.LongType()),
        T.StructField("turnovers", T.LongType()),
        T.StructField("plusMinusPoints", T.LongType()),
        T.StructField("comment", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DECLARED = {GAMES: GAMES_SCHEMA, BOX_SCORES: BOX_SCORES_SCHEMA}

# Natural key of one delivery's subject: a later delivery of the same key
# supersedes an earlier one.
GAME_KEY = ("game_id",)
BOX_SCORE_KEY = ("gameId", "personId", "home")


def check_declared_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Reject a dataset whose columns or types differ from ``schema``.

    Only file footers are read, so the check costs no scan of the rows.
    """
    found = spark.read.parquet(path).schema
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    if want != got:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise ValueError(
            f"{path} does not match the declared schema; missing {missing}, unexpected {extra}"
        )


def read_declared(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema after checking the files agree."""
    path = table_path(source_dir, table)
    schema = DECLARED[table]
    check_declared_schema(spark, path, schema)
    size_tasks(spark, stored_bytes(spark, path))
    return spark.read.schema(schema).parquet(path)
