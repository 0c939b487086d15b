"""What was known about both teams before each game, as input for predictive models.

Features come from calendar days before the game only.  Games are first added
up per team and day, so the running sums go over days, whose number does not
grow with the feed, and are then joined back to the games.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.expressions import local_datetime
from courtside.operators.deliveries import latest_per_key
from courtside.plans import sql_text
from courtside.session import use_utc
from courtside.sources import raw


def dated_games(current_games: DataFrame) -> DataFrame:
    """Games with a date: day, teams, home_win (null if unfinished) and the home side's margin."""
    finished = F.col("wl_home").isNotNull() & F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()
    return current_games.where(F.col("game_date").isNotNull()).select(
        "game_id",
        "season_id",
        local_datetime("game_date").cast("date").alias("game_date"),
        F.col("team_abbreviation_home").alias("home_team"),
        F.col("team_abbreviation_away").alias("away_team"),
        F.when(finished, F.col("wl_home") == "W").alias("home_win"),
        F.when(finished, F.col("pts_home") - F.col("pts_away")).alias("margin"),
    )


def earlier(value: str, *group: str) -> Column:
    """The sum of ``value`` over the group's earlier days; 0 if there are none."""
    days = Window.partitionBy(*group).orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(days), F.lit(0))


def team_form(games: DataFrame) -> DataFrame:
    """Per team, season id and day with a game: games, win_pct, margin and rest_days before that day."""

    def side(team: str, win: Column, margin: Column) -> Column:
        return F.struct(F.col(team).alias("team"), win.cast("long").alias("win"), margin.alias("margin"))

    home = side("home_team", F.col("home_win"), F.col("margin"))
    away = side("away_team", ~F.col("home_win"), -F.col("margin"))
    days = (
        games.select("season_id", "game_date", F.inline(F.array(home, away)))
        .groupBy("team", "season_id", "game_date")
        .agg(F.count("win").alias("games"), F.sum("win").alias("wins"), F.sum("margin").alias("margins"))
        .withColumn("day", F.unix_date("game_date"))
    )
    any_season = Window.partitionBy("team").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    before = {name: earlier(name, "team", "season_id") for name in ("games", "wins", "margins")}
    known = days.select(
        "team", "season_id", "game_date", *(c.alias(name) for name, c in before.items()),
        (F.col("day") - F.max("day").over(any_season)).alias("rest_days"),
    )
    some = F.col("games") > 0
    return known.select(
        "team", "season_id", "game_date", "games",
        F.when(some, F.col("wins") / F.col("games")).alias("win_pct"),
        F.when(some, F.col("margins") / F.col("games")).alias("margin"),
        "rest_days",
    )


def with_pair(games: DataFrame) -> DataFrame:
    return games.withColumns({"low": F.least("home_team", "away_team"), "high": F.greatest("home_team", "away_team")})


def earlier_meetings(games: DataFrame) -> DataFrame:
    """Per pair of teams and day with a game of theirs: finished games before it, and those that ``low`` won."""
    low_win = (F.col("home_win") == (F.col("home_team") == F.col("low"))).cast("long")
    days = with_pair(games).groupBy("low", "high", "game_date").agg(F.count(low_win).alias("met"), F.sum(low_win).alias("won"))
    return days.select(
        "low", "high", "game_date",
        earlier("met", "low", "high").alias("meetings"), earlier("won", "low", "high").alias("low_wins"),
    )


def features(games: DataFrame) -> DataFrame:
    """One row per game of ``dated_games``, finished or not."""
    form = team_form(games)

    def form_of(side: str) -> DataFrame:
        names = {"team": f"{side}_team"} | {c: f"{side}_{c}" for c in ("games", "win_pct", "margin", "rest_days")}
        return form.withColumnsRenamed(names)

    home_is_low = F.col("home_team") == F.col("low")
    return (
        with_pair(games.drop("margin"))
        .join(form_of("home"), ["home_team", "season_id", "game_date"], "left")
        .join(form_of("away"), ["away_team", "season_id", "game_date"], "left")
        .join(earlier_meetings(games), ["low", "high", "game_date"], "left")
        .select(
            "game_id", "season_id", "game_date", "home_team", "away_team",
            F.coalesce("home_games", F.lit(0)).alias("home_games"), "home_win_pct", "home_margin", "home_rest_days",
            F.coalesce("away_games", F.lit(0)).alias("away_games"), "away_win_pct", "away_margin", "away_rest_days",
            F.coalesce("meetings", F.lit(0)).alias("meetings"),
            F.coalesce(F.when(home_is_low, F.col("low_wins")).otherwise(F.col("meetings") - F.col("low_wins")), F.lit(0))
            .alias("meeting_wins"),
            "home_win",
        )
    )


def pregame_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both teams' record, rest and earlier meetings before every current game that has a date."""
    use_utc(spark)
    return features(dated_games(latest_per_key(raw.read_games(spark, source_dir), raw.GAME_KEY)))


def _form_sql(team: str) -> str:
    own = "t.season_id = g.season_id AND t.w IS NOT NULL"
    return (
        f"SELECT g.game_id, count(*) FILTER ({own}) AS n, avg(CAST(t.w AS INTEGER)) FILTER ({own}) AS p, "
        f"avg(t.m) FILTER ({own}) AS m, CAST(g.d - max(t.d) AS INTEGER) AS rest "
        f"FROM g LEFT JOIN t ON t.team = g.{team} AND t.d < g.d GROUP BY g.game_id, g.d"
    )


PREGAME_FEATURES_SQL = (
    "WITH g AS (SELECT game_id, season_id, CAST(CAST(game_date AS TIMESTAMP) AS DATE) AS d, "
    "team_abbreviation_home AS h, team_abbreviation_away AS a, pts_home - pts_away AS m, "
    "CASE WHEN pts_home IS NOT NULL AND pts_away IS NOT NULL THEN wl_home = 'W' END AS w "
    f"FROM ({sql_text.CURRENT_GAMES}) WHERE game_date IS NOT NULL), "
    "t AS (SELECT season_id, d, h AS team, w, m FROM g UNION ALL SELECT season_id, d, a, NOT w, -m FROM g), "
    f"hf AS ({_form_sql('h')}), af AS ({_form_sql('a')}), "
    "met AS (SELECT g.game_id, count(p.w) AS n, count(*) FILTER (p.w = (p.h = g.h)) AS won FROM g LEFT JOIN g p "
    "ON p.d < g.d AND ((p.h = g.h AND p.a = g.a) OR (p.h = g.a AND p.a = g.h)) GROUP BY g.game_id) "
    "SELECT g.game_id, season_id, d AS game_date, h AS home_team, a AS away_team, "
    "hf.n AS home_games, hf.p AS home_win_pct, hf.m AS home_margin, hf.rest AS home_rest_days, "
    "af.n AS away_games, af.p AS away_win_pct, af.m AS away_margin, af.rest AS away_rest_days, "
    "met.n AS meetings, met.won AS meeting_wins, w AS home_win "
    "FROM g JOIN hf USING (game_id) JOIN af USING (game_id) JOIN met USING (game_id)"
)
