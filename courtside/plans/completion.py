"""Game results completed from the box scores.

Some games are missing from the game-results feed or were delivered before
they ended, while their box scores are there.  This job merges both feeds into
one complete table with the columns of the game feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.expressions import TIPOFF_PATTERN, game_type_digit, start_year_of_game
from courtside.functions.metrics import SIDES, TEAM_METRICS, other_side
from courtside.operators.box_scores import TEAM_TOTALS_ID
from courtside.operators.deliveries import latest_per_key
from courtside.plans import sql_text
from courtside.session import scratch_path, use_utc
from courtside.sources import raw
from courtside.sources.sink import write_and_read_back

# Game-feed metrics and the box-score columns of the same meaning.
BOX_SCORE_COLUMNS = {
    "pts": "points",
    "fgm": "fieldGoalsMade",
    "fga": "fieldGoalsAttempted",
    "fg_pct": "fieldGoalsPercentage",
    "fg3m": "threePointersMade",
    "fg3a": "threePointersAttempted",
    "fg3_pct": "threePointersPercentage",
    "ftm": "freeThrowsMade",
    "fta": "freeThrowsAttempted",
    "ft_pct": "freeThrowsPercentage",
    "oreb": "reboundsOffensive",
    "dreb": "reboundsDefensive",
    "reb": "reboundsTotal",
    "ast": "assists",
}
SEASON_TYPES = {1: "Pre Season", 2: "Regular Season", 4: "Playoffs", 5: "PlayIn"}


def side_totals(box: DataFrame, teams: DataFrame) -> DataFrame:
    """(game_id, home, away): what the current team-totals row of each side says, in game-feed terms."""
    totals = latest_per_key(box.where(F.col("personId") == TEAM_TOTALS_ID), raw.BOX_SCORE_KEY)
    # a league has a few dozen teams
    named = totals.join(F.broadcast(teams.select("city", "abbreviation")), F.col("playerteamCity") == F.col("city"), "left")
    date = F.when(F.col("gameDate").rlike(TIPOFF_PATTERN), F.concat(F.substring("gameDate", 1, 10), F.lit(" 00:00:00")))
    side = F.struct(
        F.col("abbreviation").alias("team_abbreviation"),
        F.concat_ws(" ", "playerteamCity", "playerteamName").alias("team_name"),
        date.alias("game_date"),
        *[F.col(BOX_SCORE_COLUMNS[m]).cast("double").alias(m) for m in TEAM_METRICS],
    )
    return named.groupBy(F.col("gameId").alias("_totals_game")).agg(
        F.max(F.when(F.col("home"), side)).alias("_home"), F.max(F.when(~F.col("home"), side)).alias("_away")
    )


def complete_games(games: DataFrame, box: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per game id of either feed; values that the game feed lacks come from the box scores.

    Results follow from the final points, and season and type of a missing game
    from its id.  ``filled_metrics`` counts the metrics taken from box scores.
    """
    # every game of the box scores, also those without a team-totals row
    ids = box.select(F.col("gameId").alias("_box_game")).distinct()
    rows = (
        latest_per_key(games, raw.GAME_KEY)
        .join(ids, F.col("game_id") == F.col("_box_game"), "full")
        .withColumn("game_id", F.coalesce("game_id", "_box_game"))
        .join(side_totals(box, teams), F.col("game_id") == F.col("_totals_game"), "left")
    )
    digit, year = game_type_digit("game_id"), start_year_of_game("game_id")
    kinds = F.coalesce(*[F.when(digit == d, name) for d, name in SEASON_TYPES.items()])

    def filled(name: str, side: str) -> Column:
        return F.coalesce(F.col(f"{name}_{side}"), F.col(f"_{side}")[name])

    def result(side: str) -> Column:
        own, other = filled("pts", side), filled("pts", other_side(side))
        return F.coalesce(F.col(f"wl_{side}"), F.when(own > other, "W").when(own < other, "L"))

    metrics = [(m, side) for side in SIDES for m in TEAM_METRICS]
    count = sum((F.col(f"{m}_{s}").isNull() & F.col(f"_{s}")[m].isNotNull()).cast("int") for m, s in metrics)
    names = []
    for side in SIDES:
        names += [filled(c, side).alias(f"{c}_{side}") for c in ("team_abbreviation", "team_name")]
        names.append(result(side).alias(f"wl_{side}"))
    return rows.select(
        "game_id",
        F.coalesce("season_id", (digit * 10_000 + year).cast("long")).alias("season_id"),
        F.coalesce("season_type", kinds).alias("season_type"),
        F.coalesce("game_date", F.col("_home.game_date"), F.col("_away.game_date")).alias("game_date"),
        *names,
        *[filled(m, side).alias(f"{m}_{side}") for m, side in metrics],
        # a side without a team-totals row has nothing to fill with
        F.coalesce(count, F.lit(0)).alias("filled_metrics"),
    )


def complete_game_results(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the completed game table as ``games_detail`` under ``output_dir`` and return it.

    With box scores beside it, that folder can be the source of the season jobs.
    """
    use_utc(spark)
    games, box = raw.read_games(spark, source_dir), raw.read_box_scores(spark, source_dir)
    table = complete_games(games, box, raw.read_teams(spark, source_dir))
    return write_and_read_back(spark, table, raw.table_path(output_dir or scratch_path(spark, "completed"), raw.GAMES))


# ---------------------------------------------------------------- results stated in SQL

_KINDS = " ".join(f"WHEN {d} THEN '{name}'" for d, name in SEASON_TYPES.items())


def _filled(name: str, side: str) -> str:
    box = {"team_abbreviation": "abbreviation", "team_name": "playerteamCity || ' ' || playerteamName"}
    source = box.get(name) or f"CAST({BOX_SCORE_COLUMNS.get(name)} AS DOUBLE)"
    for column in ("abbreviation", "playerteamCity", "playerteamName", BOX_SCORE_COLUMNS.get(name, "-")):
        source = source.replace(column, f"{side[0]}.{column}")
    return f"coalesce(g.{name}_{side}, {source})"


def _result(side: str) -> str:
    own, other = _filled("pts", side), _filled("pts", other_side(side))
    return f"coalesce(g.wl_{side}, CASE WHEN {own} > {other} THEN 'W' WHEN {own} < {other} THEN 'L' END)"


COMPLETE_GAME_RESULTS_SQL = (
    f"WITH g AS ({sql_text.CURRENT_GAMES}), t AS (SELECT b.*, abbreviation, "
    f"CASE WHEN {sql_text.tipoff_parses('gameDate')} THEN substr(gameDate, 1, 10) || ' 00:00:00' END AS day "
    f"FROM ({sql_text.CURRENT_BOX_SCORES}) b LEFT JOIN teams ON playerteamCity = city WHERE personId = 0), "
    "ids AS (SELECT game_id AS id FROM games_detail UNION SELECT gameId FROM player_statistics) "
    "SELECT id AS game_id, coalesce(season_id, id // 10000000000000 * 10000 + 2000 + id // 100000000000 % 100) AS season_id, "
    f"coalesce(season_type, CASE id // 10000000000000 {_KINDS} END) AS season_type, "
    "coalesce(game_date, h.day, a.day) AS game_date, "
    + ", ".join(
        f"{_filled('team_abbreviation', s)} AS team_abbreviation_{s}, {_filled('team_name', s)} AS team_name_{s}, "
        f"{_result(s)} AS wl_{s}"
        for s in SIDES
    )
    + ", "
    + ", ".join(f"{_filled(m, s)} AS {m}_{s}" for s in SIDES for m in TEAM_METRICS)
    + ", CAST("
    + " + ".join(
        f"CAST(g.{m}_{s} IS NULL AND {s[0]}.{BOX_SCORE_COLUMNS[m]} IS NOT NULL AS INTEGER)" for s in SIDES for m in TEAM_METRICS
    )
    + " AS INTEGER) AS filled_metrics FROM ids LEFT JOIN g ON g.game_id = id "
    "LEFT JOIN t h ON h.gameId = id AND h.home LEFT JOIN t a ON a.gameId = id AND NOT a.home"
)
