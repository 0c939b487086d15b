"""Dashboard reports over the season tables.

Each report takes the season table as a DataFrame, so it runs the same over
a published catalog table, a processed Parquet output or a plan built from
raw deliveries.  Reports round to one decimal with ties away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.expressions import round_half_up_1
from courtside.functions.metrics import PLAYER_SEASON_KEYS
from courtside.plans import player_seasons, sql_text, team_seasons
from courtside.plans.player_seasons import build_player_season_stats
from courtside.plans.team_seasons import team_season_stats_view
from courtside.session import use_utc
from courtside.sources import raw

TOP_SCORERS_LIMIT = 100
ALL_SEASONS = "%"


def summarize_league(team_stats: DataFrame) -> DataFrame:
    """One row: distinct teams, distinct seasons and the latest season."""
    return team_stats.agg(
        F.count_distinct("team").alias("total_teams"),
        F.count_distinct("season").alias("total_seasons"),
        F.max("season").alias("latest_season"),
    )


def list_seasons(team_stats: DataFrame) -> DataFrame:
    """Distinct non-null seasons, newest first."""
    return (
        team_stats.select("season")
        .where(F.col("season").isNotNull())
        .distinct()
        .orderBy(F.col("season").desc())
    )


def ppg_trend(team_stats: DataFrame) -> DataFrame:
    """Per season, ascending: the unweighted mean of team_pts over team-season rows."""
    return (
        team_stats.groupBy("season")
        .agg(round_half_up_1(F.avg(F.col("team_pts").cast("double"))).alias("avg_ppg"))
        .orderBy("season")
    )


def top_rows_by_points(player_stats: DataFrame, n: int = TOP_SCORERS_LIMIT) -> DataFrame:
    """The ``n`` player-season rows with the highest PTS, ties broken by the key.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    best ``n`` rows and only those reach the final merge.
    """
    order = [F.col("PTS").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in PLAYER_SEASON_KEYS]
    return player_stats.orderBy(*order).limit(n)


def standings(team_stats: DataFrame, season_filter: str = ALL_SEASONS) -> DataFrame:
    """Standings rows whose season, as text, matches the LIKE pattern ``season_filter``.

    The pattern is bound as a value, never spliced into SQL text.
    """
    rows = team_stats.where(F.col("season").cast("string").like(season_filter))
    return (
        rows.orderBy(
            F.col("season").desc_nulls_last(),
            F.col("wins").desc_nulls_last(),
            F.col("season_id").asc_nulls_last(),
            F.col("team").asc_nulls_last(),
            F.col("team_name").asc_nulls_last(),
        ).select(
            "team_name",
            "season",
            "wins",
            "losses",
            "total_games",
            round_half_up_1(F.lit(100.0) * F.col("wins") / F.col("total_games")).alias("win_pct"),
            round_half_up_1(F.col("team_pts")).alias("ppg"),
            round_half_up_1(F.col("opponent_pts")).alias("opp_ppg"),
            round_half_up_1(
                F.col("team_pts").cast("double") - F.col("opponent_pts").cast("double")
            ).alias("point_diff"),
        )
    )


def league_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: distinct teams, distinct seasons and the latest season."""
    return summarize_league(team_season_stats_view(spark, source_dir))


def distinct_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-null seasons, newest first."""
    return list_seasons(team_season_stats_view(spark, source_dir))


def league_ppg_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season, ascending: the unweighted mean of team_pts over team-season rows."""
    return ppg_trend(team_season_stats_view(spark, source_dir))


def team_standings(
    spark: SparkSession, source_dir: str, season_filter: str = ALL_SEASONS
) -> DataFrame:
    """Standings rows whose season, as text, matches the LIKE pattern ``season_filter``."""
    return standings(team_season_stats_view(spark, source_dir), season_filter)


def top_scorers(spark: SparkSession, source_dir: str, n: int = TOP_SCORERS_LIMIT) -> DataFrame:
    """The 100 player-season rows with the highest PTS, ties broken by the key."""
    use_utc(spark)
    table = build_player_season_stats(
        raw.read_box_scores(spark, source_dir), raw.read_games(spark, source_dir), by_game=False
    )
    return top_rows_by_points(table, n)


# ---------------------------------------------------------------- results stated in SQL

_TEAM = f"({team_seasons.TEAM_SEASON_STATS_SQL})"
_PLAYER = f"({player_seasons.PLAYER_SEASON_STATS_SQL})"

LEAGUE_SUMMARY_SQL = (
    "SELECT count(DISTINCT team) AS total_teams, count(DISTINCT season) AS total_seasons, "
    f"max(season) AS latest_season FROM {_TEAM}"
)

DISTINCT_SEASONS_SQL = (
    f"SELECT DISTINCT season FROM {_TEAM} WHERE season IS NOT NULL ORDER BY season DESC"
)

LEAGUE_PPG_TREND_SQL = (
    f"SELECT season, {sql_text.round_half_up_1('avg(CAST(team_pts AS DOUBLE))')} AS avg_ppg "
    f"FROM {_TEAM} GROUP BY season ORDER BY season"
)

TOP_SCORERS_SQL = (
    f"SELECT * FROM {_PLAYER} ORDER BY \"PTS\" DESC NULLS LAST, season ASC NULLS LAST, "
    "firstName ASC NULLS LAST, lastName ASC NULLS LAST, personId ASC NULLS LAST, "
    f"gameType ASC NULLS LAST LIMIT {TOP_SCORERS_LIMIT}"
)

TEAM_STANDINGS_SQL = (
    "SELECT team_name, season, wins, losses, total_games, "
    f"{sql_text.round_half_up_1('CAST(wins AS DOUBLE) * 100 / total_games')} AS win_pct, "
    f"{sql_text.round_half_up_1('team_pts')} AS ppg, "
    f"{sql_text.round_half_up_1('opponent_pts')} AS opp_ppg, "
    f"{sql_text.round_half_up_1('CAST(team_pts AS DOUBLE) - CAST(opponent_pts AS DOUBLE)')} AS point_diff "
    f"FROM {_TEAM} WHERE CAST(season AS VARCHAR) LIKE '%' "
    "ORDER BY season DESC NULLS LAST, wins DESC NULLS LAST, season_id ASC NULLS LAST, "
    "team ASC NULLS LAST, team_name ASC NULLS LAST"
)
