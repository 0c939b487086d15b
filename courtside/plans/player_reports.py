"""Player reports over current box scores.

Most reports read *current* box scores: per (gameId, personId, home) the
delivery with the greatest loaded_at.  Team-totals rows (personId 0) are
removed before deduplicating; the key includes personId, so this cannot
change which delivery wins, and it drops the one hot key of the feed before
any shuffle.  Season is the start year encoded in the game id, and the
regular season is game-type digit 2.

Deduplication keeps at most one row per key and map task before its
exchange, so repeated copies never pile up in one task; every later
aggregation is two-phase, so only partial aggregates of a few numbers cross
the network afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.expressions import (
    local_date_of_tipoff,
    null_if_zero_ratio,
    try_instant,
)
from courtside.functions.metrics import FREE_THROW_WEIGHT
from courtside.functions.text import nfc
from courtside.operators.box_scores import TEAM_TOTALS_ID, played, season_of_game
from courtside.operators.deliveries import latest_per_key
from courtside.operators.sequence import positions
from courtside.plans import sql_text
from courtside.session import use_utc
from courtside.sources import raw

QUALIFYING_GAMES = 10
LEADERS = 10
MIN_PER36_MINUTES = 100.0
LONG_NOTE_CHARS = 200
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def current_player_lines(box: DataFrame) -> DataFrame:
    """Current box-score rows of real players, with season and regular flag."""
    people = box.where(F.col("personId") != TEAM_TOTALS_ID)
    return season_of_game(latest_per_key(people, raw.BOX_SCORE_KEY))


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current box-score rows of real players, with season and regular flag."""
    use_utc(spark)
    return current_player_lines(raw.read_box_scores(spark, source_dir))


def regular_played(lines: DataFrame) -> DataFrame:
    return played(lines).where(F.col("regular"))


def season_lines(rows: DataFrame) -> DataFrame:
    """Per (personId, season): distinct games and summed counting stats."""
    return rows.groupBy("personId", "season").agg(
        F.count_distinct("gameId").alias("games"),
        F.sum("points").alias("points"),
        F.sum("reboundsTotal").alias("rebounds"),
        F.sum("assists").alias("assists"),
    )


def _per_game(total: str) -> Column:
    return F.col(total).cast("double") / F.col("games").cast("double")


# ---------------------------------------------------------------- comments


def count_dnp_reasons(lines: DataFrame) -> DataFrame:
    """Why players did not play: comment up to its second ' - ', trimmed."""
    rows = lines.where(F.col("points").isNull() & F.col("comment").isNotNull())
    reason = F.trim(F.substring_index(F.col("comment"), " - ", 2))
    return (
        rows.withColumn("reason", reason)
        .groupBy("season", "reason")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("personId").alias("players"),
            F.sum(F.when(F.length("comment") > LONG_NOTE_CHARS, 1).otherwise(0)).cast("long").alias("long_notes"),
        )
    )


def dnp_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why players did not play: comment up to its second ' - ', trimmed."""
    return count_dnp_reasons(_current(spark, source_dir))


# ---------------------------------------------------------------- game level


def _top_of_group(rows: DataFrame, group: list[str], value: str, tie_id: str) -> DataFrame:
    """Per group: the largest ``value``, rows reaching it, and the smallest ``tie_id`` among them.

    Rows are first counted per (group, value), a two-phase aggregate; the
    ranking then runs over distinct values only, which are few (points in a
    game), so no group's rows ever meet in one task.
    """
    per_value = rows.groupBy(*group, value).agg(
        F.count(F.lit(1)).alias("_reach"), F.min(tie_id).alias("_first")
    )
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return (
        per_value.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(*group, value, "_reach", "_first")
    )


def top_scorer_per_game(lines: DataFrame) -> DataFrame:
    """Per game: the top points, how many reached it, and the smallest such personId."""
    top = _top_of_group(played(lines), ["gameId"], "points", "personId")
    return top.select(
        "gameId",
        F.col("points").alias("top_points"),
        F.col("_reach").alias("scorers"),
        F.col("_first").alias("top_personId"),
    )


def game_top_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game: the top points, how many reached it, and the smallest such personId."""
    return top_scorer_per_game(_current(spark, source_dir))


# ---------------------------------------------------------------- season and career


def career_totals(lines: DataFrame) -> DataFrame:
    """Regular-season career totals, built from per-season lines.

    A game id belongs to one season, so distinct games add up across seasons
    and only one distinct count is needed.
    """
    per_season = season_lines(regular_played(lines))
    return per_season.groupBy("personId").agg(
        F.sum("games").alias("games"),
        F.count(F.lit(1)).alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.sum("points").alias("points"),
        F.sum("rebounds").alias("rebounds"),
        F.sum("assists").alias("assists"),
    ).withColumn("ppg", _per_game("points"))


def player_career_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regular-season career totals, built from per-season lines."""
    return career_totals(_current(spark, source_dir))


def season_totals(lines: DataFrame) -> DataFrame:
    """Regular-season totals with pooled shooting percentages."""
    totals = {
        "numMinutes": "minutes",
        "points": "points",
        "fieldGoalsMade": "fgm",
        "fieldGoalsAttempted": "fga",
        "threePointersMade": "fg3m",
        "threePointersAttempted": "fg3a",
        "freeThrowsMade": "ftm",
        "freeThrowsAttempted": "fta",
    }
    t = regular_played(lines).groupBy("personId", "season").agg(
        F.count_distinct("gameId").alias("games"), *[F.sum(c).alias(a) for c, a in totals.items()]
    )
    tsa = 2 * (F.col("fga") + F.lit(0.44) * F.col("fta"))
    return t.select(
        "*",
        null_if_zero_ratio(F.col("fgm"), F.col("fga")).alias("fg_pct"),
        null_if_zero_ratio(F.col("fg3m"), F.col("fg3a")).alias("fg3_pct"),
        null_if_zero_ratio(F.col("ftm"), F.col("fta")).alias("ft_pct"),
        null_if_zero_ratio(F.col("points"), tsa).alias("ts_pct"),
    )


def player_season_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regular-season totals with pooled shooting percentages."""
    return season_totals(_current(spark, source_dir))


def leaders(lines: DataFrame, min_games: int = QUALIFYING_GAMES, top: int = LEADERS) -> DataFrame:
    """Top ``top`` qualifying players per season in points, rebounds and assists per game.

    ``rank() <= top`` lets Spark cut each season's candidates map-side (a
    partial window group limit) before the exchange, so a season's final
    window sees only a few rows per task however many players it has.
    Ties at the cut are all kept.
    """
    per = season_lines(regular_played(lines)).where(F.col("games") >= min_games)
    metric = F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias("metric"), _per_game(total).alias("per_game"))
                for name, total in (("points", "points"), ("rebounds", "rebounds"), ("assists", "assists"))
            ]
        )
    )
    long = per.select("season", "personId", "games", metric).where(F.col("per_game").isNotNull())
    w = Window.partitionBy("season", "metric").orderBy(F.col("per_game").desc())
    return (
        long.withColumn("leader_rank", F.rank().over(w).cast("int"))
        .where(F.col("leader_rank") <= top)
        .select("season", "metric", "personId", "leader_rank", "games", "per_game")
    )


def season_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten qualifying players (10+ games) per regular season in points, rebounds and assists per game."""
    return leaders(_current(spark, source_dir))


def game_highs(lines: DataFrame) -> DataFrame:
    """Each player's single-game scoring high per season (all game types)."""
    top = _top_of_group(played(lines), ["personId", "season"], "points", "gameId")
    return top.select(
        "personId",
        "season",
        F.col("points").alias("high_points"),
        F.col("_reach").alias("high_games"),
        F.col("_first").alias("high_game_id"),
    )


def player_game_highs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's single-game scoring high per season (all game types)."""
    return game_highs(_current(spark, source_dir))


def count_double_doubles(lines: DataFrame) -> DataFrame:
    """Games with at least two (double-double) or three (triple-double) categories >= 10."""
    cats = ("points", "reboundsTotal", "assists", "steals", "blocks")
    tens = sum(F.when(F.col(c) >= 10, 1).otherwise(0) for c in cats)
    return (
        regular_played(lines)
        .withColumn("_tens", tens)
        .groupBy("personId", "season")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum(F.when(F.col("_tens") >= 2, 1).otherwise(0)).cast("long").alias("double_doubles"),
            F.sum(F.when(F.col("_tens") >= 3, 1).otherwise(0)).cast("long").alias("triple_doubles"),
        )
    )


def double_doubles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games with at least two (double-double) or three (triple-double) categories >= 10."""
    return count_double_doubles(_current(spark, source_dir))


def per36(lines: DataFrame, min_minutes: float = MIN_PER36_MINUTES) -> DataFrame:
    """Per-36-minute rates for player seasons with at least ``min_minutes`` minutes."""
    rows = regular_played(lines).where(F.col("numMinutes").isNotNull())
    t = rows.groupBy("personId", "season").agg(
        F.sum("numMinutes").alias("minutes"),
        F.sum("points").alias("_pts"),
        F.sum("reboundsTotal").alias("_reb"),
        F.sum("assists").alias("_ast"),
    ).where(F.col("minutes") >= min_minutes)
    def rate(c: str) -> Column:
        return F.lit(36.0) * F.col(c) / F.col("minutes")

    return t.select(
        "personId", "season", "minutes",
        rate("_pts").alias("pts_per36"), rate("_reb").alias("reb_per36"), rate("_ast").alias("ast_per36"),
    )


def player_per36(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-36-minute rates for regular-season player seasons with at least 100 minutes."""
    return per36(_current(spark, source_dir))


ADVANCED_INPUTS = {
    "MIN": "numMinutes", "FGA": "fieldGoalsAttempted", "FGM": "fieldGoalsMade", "FG3A": "threePointersAttempted",
    "FTA": "freeThrowsAttempted", "TO": "turnovers", "AST": "assists", "BLK": "blocks",
    "OREB": "reboundsOffensive", "DREB": "reboundsDefensive",
}


def advanced_stats(box: DataFrame) -> DataFrame:
    """Usage, assist, rebound, block and turnover rates per player and regular season, in percent.

    A player's sums are set against those of both teams over the same games,
    scaled by the share of the team's minutes that the player was on court.
    Games without both team-totals rows are left out.
    """
    current = season_of_game(latest_per_key(box, raw.BOX_SCORE_KEY)).where("regular")
    line = F.struct(*[F.col(c).cast("double").alias(k) for k, c in ADVANCED_INPUTS.items()])
    sides = (
        current.where(F.col("personId") == TEAM_TOTALS_ID)
        .groupBy("gameId")
        .agg(F.max(F.when(F.col("home"), line)).alias("h"), F.max(F.when(~F.col("home"), line)).alias("a"))
        .where(F.col("h").isNotNull() & F.col("a").isNotNull())
    )
    rows = played(current.where(F.col("personId") != TEAM_TOTALS_ID)).where(
        F.col("numMinutes").isNotNull() & F.col("home").isNotNull()
    )
    lines = rows.join(sides, "gameId").select(
        "personId",
        "season",
        "gameId",
        line.alias("p"),
        F.when(F.col("home"), F.col("h")).otherwise(F.col("a")).alias("t"),
        F.when(F.col("home"), F.col("a")).otherwise(F.col("h")).alias("o"),
    )
    sums = lines.groupBy("personId", "season").agg(
        F.count_distinct("gameId").alias("games"),
        *[F.sum(F.col(side)[k]).alias(f"{side}_{k}") for side in "pto" for k in ADVANCED_INPUTS],
    )

    def plays(side: str) -> Column:
        return F.col(f"{side}_FGA") + FREE_THROW_WEIGHT * F.col(f"{side}_FTA") + F.col(f"{side}_TO")

    def over(value: Column, divisor: Column) -> Column:
        return F.when(divisor > 0, value / divisor)

    def percent(value: Column, divisor: Column) -> Column:
        return 100 * over(value, divisor)

    share = over(F.col("p_MIN"), F.col("t_MIN") / 5)
    return sums.select(
        "personId",
        "season",
        "games",
        F.col("p_MIN").alias("minutes"),
        percent(plays("p"), share * plays("t")).alias("usage_pct"),
        percent(F.col("p_AST"), share * F.col("t_FGM") - F.col("p_FGM")).alias("ast_pct"),
        percent(F.col("p_OREB"), share * (F.col("t_OREB") + F.col("o_DREB"))).alias("oreb_pct"),
        percent(F.col("p_DREB"), share * (F.col("t_DREB") + F.col("o_OREB"))).alias("dreb_pct"),
        percent(F.col("p_BLK"), share * (F.col("o_FGA") - F.col("o_FG3A"))).alias("blk_pct"),
        percent(F.col("p_TO"), plays("p")).alias("tov_pct"),
    )


def player_advanced_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's rates relative to team and opponents, per regular season."""
    return advanced_stats(raw.read_box_scores(spark, source_dir))


def team_stints(lines: DataFrame) -> DataFrame:
    """Player seasons spent with more than one team (all rows, played or not)."""
    team = F.concat_ws(" ", F.col("playerteamCity"), F.col("playerteamName"))
    team = F.when(F.col("playerteamCity").isNotNull() & F.col("playerteamName").isNotNull(), team)
    return (
        lines.groupBy("personId", "season")
        .agg(F.array_sort(F.collect_set(team)).alias("teams"))
        .withColumn("team_count", F.size("teams"))
        .where(F.col("team_count") > 1)
        .select("personId", "season", "team_count", "teams")
    )


def player_team_stints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player seasons spent with more than one team (all rows, played or not)."""
    return team_stints(_current(spark, source_dir))


def team_splits(lines: DataFrame) -> DataFrame:
    """Regular-season lines per player, season and team, for players who changed teams.

    team_count tells how many teams the player appeared for that season, so
    a report can keep traded players only.
    """
    team = F.concat_ws(" ", F.col("playerteamCity"), F.col("playerteamName"))
    rows = regular_played(lines).where(
        F.col("playerteamCity").isNotNull() & F.col("playerteamName").isNotNull()
    ).withColumn("team", team)
    per = rows.groupBy("personId", "season", "team").agg(
        F.count_distinct("gameId").alias("games"),
        F.sum("points").alias("_pts"),
        F.sum("reboundsTotal").alias("_reb"),
        F.sum("assists").alias("_ast"),
    )
    # a player appears for a handful of teams in a season
    w = Window.partitionBy("personId", "season")
    return per.select(
        "personId", "season", "team", "games",
        _per_game("_pts").alias("ppg"),
        _per_game("_reb").alias("rpg"),
        _per_game("_ast").alias("apg"),
        F.count(F.lit(1)).over(w).cast("int").alias("team_count"),
    )


def player_team_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regular-season lines per player, season and team, for players who changed teams."""
    return team_splits(_current(spark, source_dir))


def whole_years(born: Column, on: Column) -> Column:
    """Completed years between two dates (a birthday not yet reached this year counts 0)."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_profile(lines: DataFrame, players: DataFrame) -> DataFrame:
    """Players, games and mean points at each age (local game date minus birthdate)."""
    rows = regular_played(lines).where(try_instant("gameDate").isNotNull())
    born = players.select("personId", "birthdate")
    return (
        rows.join(born, "personId", "inner")
        .withColumn("age", whole_years(F.col("birthdate"), local_date_of_tipoff("gameDate")))
        .groupBy("age")
        .agg(
            F.count_distinct("personId").alias("players"),
            F.count(F.lit(1)).alias("games"),
            F.avg("points").alias("avg_points"),
        )
    )


def player_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players, games and mean points at each age (local game date minus birthdate)."""
    lines = _current(spark, source_dir)
    return age_profile(lines, raw.read_players(spark, source_dir))


def rolling_points(lines: DataFrame, window: int = 5) -> DataFrame:
    """Mean points over each played row and up to ``window - 1`` earlier rows of the season.

    Each row's position in its player season is computed without gathering
    the season in one task (``positions``); every row then contributes its
    points to itself and the next ``window - 1`` positions, an equi-join on
    (personId, season, position) with a fixed fan-out.
    """
    tip = try_instant("gameDate")
    rows = played(lines).where(tip.isNotNull()).withColumn("_tip", tip)
    rows = positions(
        rows.select("gameId", "personId", "home", "season", "points", "_tip"),
        ["personId", "season"],
        ["_tip", "gameId"],
    )
    spread = rows.select(
        "personId", "season", "points", F.explode(F.sequence(F.lit(0), F.lit(window - 1))).alias("_k"), "_pos"
    ).select("personId", "season", "points", (F.col("_pos") + F.col("_k")).alias("_pos"))
    frames = spread.groupBy("personId", "season", "_pos").agg(
        F.avg("points").alias("rolling_avg"), F.count("points").cast("int").alias("window_games")
    )
    return rows.join(frames, ["personId", "season", "_pos"], "inner").select(
        "gameId", "personId", "home", "season", "points", "rolling_avg", "window_games"
    )


def player_rolling_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-game rolling mean of points for every played row of a player season."""
    return rolling_points(_current(spark, source_dir))


def consistency(lines: DataFrame, min_games: int = QUALIFYING_GAMES) -> DataFrame:
    """Mean, sample standard deviation and coefficient of variation of points."""
    t = regular_played(lines).groupBy("personId", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("points").alias("mean_points"),
        F.stddev_samp("points").alias("sd_points"),
    ).where(F.col("games") >= min_games)
    return t.withColumn("cv", null_if_zero_ratio(F.col("sd_points"), F.col("mean_points")))


def player_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, sample standard deviation and coefficient of variation of points."""
    return consistency(_current(spark, source_dir))


def season_percentiles(lines: DataFrame, min_games: int = QUALIFYING_GAMES) -> DataFrame:
    """Percent rank of points per game among a season's qualifying players.

    r - 1 (players with a smaller ppg) is the position of the first player
    with the same ppg, minus one; positions come from a range-partitioned
    sort, so a season's players never have to meet in one task.
    """
    per = (
        season_lines(regular_played(lines))
        .where(F.col("games") >= min_games)
        .select("personId", "season", _per_game("points").alias("ppg"))
    )
    ranked = positions(per, ["season"], ["ppg", "personId"])
    first = ranked.groupBy("season", "ppg").agg(F.min("_pos").alias("_r"))
    n = per.groupBy("season").agg(F.count(F.lit(1)).alias("_n"))
    return (
        ranked.join(first, ["season", "ppg"])
        .join(n, "season")
        .select(
            "personId",
            "season",
            "ppg",
            F.when(F.col("_n") > 1, (F.col("_r") - 1) / (F.col("_n") - 1)).otherwise(0.0).alias("pct_rank"),
        )
    )


def player_season_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent rank of points per game among a season's qualifying players."""
    return season_percentiles(_current(spark, source_dir))


def rookies(lines: DataFrame) -> DataFrame:
    """Each player's first regular season with its games and points per game."""
    per = season_lines(regular_played(lines))
    w = Window.partitionBy("personId").orderBy("season")
    return (
        per.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .select(
            "personId",
            F.col("season").alias("first_season"),
            "games",
            _per_game("points").alias("ppg"),
        )
    )


def rookie_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's first regular season with its games and points per game."""
    return rookies(_current(spark, source_dir))


def year_over_year(lines: DataFrame) -> DataFrame:
    """Points per game next to the same player's previous season, when it was season - 1."""
    per = season_lines(regular_played(lines)).select(
        "personId", "season", "games", _per_game("points").alias("ppg")
    )
    w = Window.partitionBy("personId").orderBy("season")
    prev = F.when(F.lag("season").over(w) == F.col("season") - 1, F.lag("ppg").over(w))
    return per.withColumn("prev_ppg", prev).withColumn("delta", F.col("ppg") - F.col("prev_ppg"))


def player_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points per game next to the same player's previous season, when it was season - 1."""
    return year_over_year(_current(spark, source_dir))


# ---------------------------------------------------------------- sketches and samples


def _played_deliveries(box: DataFrame) -> DataFrame:
    """Played rows of every delivery (repeats included), with season."""
    return season_of_game(played(box))


def distinct_players_estimate(box: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per season (relative error ``rsd``)."""
    return _played_deliveries(box).groupBy("season").agg(
        F.approx_count_distinct("personId", rsd).alias("approx_players")
    )


def approx_distinct_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per season (1% relative error)."""
    return distinct_players_estimate(raw.read_box_scores(spark, source_dir))


def points_quantiles(box: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50/90/99th percentiles of points per player game.

    ``percentile_approx`` keeps a mergeable quantile summary per task and
    returns values that occur in the data, with rank error at most n/accuracy.
    """
    q = F.percentile_approx("points", [0.5, 0.9, 0.99], accuracy)
    return (
        _played_deliveries(box)
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "season", "n",
            F.col("_q")[0].cast("long").alias("q50"),
            F.col("_q")[1].cast("long").alias("q90"),
            F.col("_q")[2].cast("long").alias("q99"),
        )
    )


def approx_points_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact count and approximate 50/90/99th percentiles of points per player game."""
    return points_quantiles(raw.read_box_scores(spark, source_dir))


def stratified_sample(
    box: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A reproducible Bernoulli sample of ``fraction`` of each season's rows.

    Whether a row is drawn depends only on a seeded hash of its delivery key,
    so the sample is the same on every run and under any partitioning, each
    season (stratum) is sampled at the same rate, and no shuffle is needed.
    """
    scale = 1_000_000
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in (*raw.BOX_SCORE_KEY, "loaded_at")])
    keep = F.pmod(h, F.lit(scale)) < F.lit(int(round(fraction * scale)))
    return season_of_game(box.where(keep)).drop("regular")


def box_score_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample of each season's box-score deliveries."""
    return stratified_sample(raw.read_box_scores(spark, source_dir))


# ---------------------------------------------------------------- names


def name_variants(box: DataFrame, players: DataFrame) -> DataFrame:
    """People whose name is spelt more than one way, and whether normalising reconciles them.

    The distinct spellings are aggregated first, so Unicode normalisation (the
    one step without a built-in) runs only on a few rows per person.
    """
    spellings = (
        box.where(F.col("personId") != TEAM_TOTALS_ID)
        .groupBy("personId", "firstName", "lastName")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )

    def norm(c: str) -> Column:
        return F.lower(F.regexp_replace(nfc(F.coalesce(F.col(c), F.lit(""))), r"^\s+|\s+$", ""))

    per = spellings.groupBy("personId").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.count_distinct(norm("firstName"), norm("lastName")).alias("normalized_spellings"),
    ).where(F.col("spellings") > 1)
    names = players.select(
        "personId", F.col("firstName").alias("player_first"), F.col("lastName").alias("player_last")
    )
    return per.join(names, "personId", "left")


def player_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """People whose name is spelt more than one way, and whether normalising reconciles them."""
    return name_variants(raw.read_box_scores(spark, source_dir), raw.read_players(spark, source_dir))


def roster_gaps(box: DataFrame, players: DataFrame) -> DataFrame:
    """People in exactly one of the player list and the box scores."""
    in_box = (
        box.where(F.col("personId") != TEAM_TOTALS_ID)
        .groupBy("personId")
        .agg(F.count(F.lit(1)).alias("box_rows"))
    )
    listed = players.select("personId").distinct().withColumn("_listed", F.lit(True))
    joined = in_box.join(listed, "personId", "full_outer")
    return joined.where(F.col("box_rows").isNull() | F.col("_listed").isNull()).select(
        "personId",
        F.col("_listed").isNotNull().alias("in_players"),
        F.coalesce(F.col("box_rows"), F.lit(0).cast(T.LongType())).alias("box_rows"),
    )


def roster_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """People in exactly one of the player list and the box scores."""
    return roster_gaps(raw.read_box_scores(spark, source_dir), raw.read_players(spark, source_dir))


# ---------------------------------------------------------------- results stated in SQL

_LINES = f"({sql_text.CURRENT_LINES})"
_PLAYED = f"({sql_text.PLAYED})"
_REG = f"({sql_text.REGULAR_PLAYED})"
_SEASON_LINES = (
    "(SELECT personId, season, count(DISTINCT gameId) AS games, sum(points) AS points, "
    f"sum(reboundsTotal) AS rebounds, sum(assists) AS assists FROM {_REG} GROUP BY personId, season)"
)

DNP_REASONS_SQL = (
    "SELECT season, reason, count(*) AS row_count, count(DISTINCT personId) AS players, "
    f"CAST(sum(CASE WHEN length(comment) > {LONG_NOTE_CHARS} THEN 1 ELSE 0 END) AS BIGINT) AS long_notes "
    "FROM (SELECT *, trim(CASE WHEN strpos(comment, ' - ') = 0 THEN comment "
    "WHEN strpos(substr(comment, strpos(comment, ' - ') + 3), ' - ') = 0 THEN comment "
    "ELSE substr(comment, 1, strpos(comment, ' - ') + 1 + strpos(substr(comment, strpos(comment, ' - ') + 3), ' - ')) END) AS reason "
    f"FROM {_LINES} WHERE points IS NULL AND comment IS NOT NULL) GROUP BY season, reason"
)

GAME_TOP_SCORERS_SQL = (
    "SELECT gameId, max(points) AS top_points, count(*) AS scorers, min(personId) AS top_personId "
    f"FROM (SELECT *, max(points) OVER (PARTITION BY gameId) AS top FROM {_PLAYED}) "
    "WHERE points = top GROUP BY gameId"
)

PLAYER_CAREER_TOTALS_SQL = (
    "SELECT personId, CAST(sum(games) AS BIGINT) AS games, count(*) AS seasons, "
    "min(season) AS first_season, max(season) AS last_season, CAST(sum(points) AS BIGINT) AS points, "
    "CAST(sum(rebounds) AS BIGINT) AS rebounds, CAST(sum(assists) AS BIGINT) AS assists, "
    f"sum(points) / sum(games) AS ppg FROM {_SEASON_LINES} GROUP BY personId"
)


def _nz(n: str, d: str) -> str:
    return f"CASE WHEN {d} <> 0 THEN CAST({n} AS DOUBLE) / {d} END"


PLAYER_SEASON_TOTALS_SQL = (
    "SELECT personId, season, games, minutes, points, fgm, fga, fg3m, fg3a, ftm, fta, "
    f"{_nz('fgm', 'fga')} AS fg_pct, {_nz('fg3m', 'fg3a')} AS fg3_pct, {_nz('ftm', 'fta')} AS ft_pct, "
    f"{_nz('points', '(2 * (fga + 0.44 * fta))')} AS ts_pct FROM ("
    "SELECT personId, season, count(DISTINCT gameId) AS games, sum(numMinutes) AS minutes, "
    "CAST(sum(points) AS BIGINT) AS points, CAST(sum(fieldGoalsMade) AS BIGINT) AS fgm, "
    "CAST(sum(fieldGoalsAttempted) AS BIGINT) AS fga, CAST(sum(threePointersMade) AS BIGINT) AS fg3m, "
    "CAST(sum(threePointersAttempted) AS BIGINT) AS fg3a, CAST(sum(freeThrowsMade) AS BIGINT) AS ftm, "
    f"CAST(sum(freeThrowsAttempted) AS BIGINT) AS fta FROM {_REG} GROUP BY personId, season)"
)

SEASON_LEADERS_SQL = (
    "SELECT season, metric, personId, CAST(leader_rank AS INTEGER) AS leader_rank, games, per_game FROM ("
    "SELECT *, rank() OVER (PARTITION BY season, metric ORDER BY per_game DESC) AS leader_rank FROM ("
    "SELECT season, 'points' AS metric, personId, games, CAST(points AS DOUBLE) / games AS per_game "
    f"FROM {_SEASON_LINES} WHERE games >= {QUALIFYING_GAMES} UNION ALL "
    "SELECT season, 'rebounds', personId, games, CAST(rebounds AS DOUBLE) / games "
    f"FROM {_SEASON_LINES} WHERE games >= {QUALIFYING_GAMES} UNION ALL "
    "SELECT season, 'assists', personId, games, CAST(assists AS DOUBLE) / games "
    f"FROM {_SEASON_LINES} WHERE games >= {QUALIFYING_GAMES}) WHERE per_game IS NOT NULL) "
    f"WHERE leader_rank <= {LEADERS}"
)

PLAYER_GAME_HIGHS_SQL = (
    "SELECT personId, season, max(points) AS high_points, count(*) AS high_games, "
    "min(gameId) AS high_game_id FROM (SELECT *, max(points) OVER (PARTITION BY personId, season) AS top "
    f"FROM {_PLAYED}) WHERE points = top GROUP BY personId, season"
)

DOUBLE_DOUBLES_SQL = (
    "SELECT personId, season, count(*) AS games, "
    "CAST(sum(CASE WHEN tens >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS double_doubles, "
    "CAST(sum(CASE WHEN tens >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS triple_doubles FROM ("
    "SELECT *, (CASE WHEN points >= 10 THEN 1 ELSE 0 END) + (CASE WHEN reboundsTotal >= 10 THEN 1 ELSE 0 END)"
    " + (CASE WHEN assists >= 10 THEN 1 ELSE 0 END) + (CASE WHEN steals >= 10 THEN 1 ELSE 0 END)"
    f" + (CASE WHEN blocks >= 10 THEN 1 ELSE 0 END) AS tens FROM {_REG}) GROUP BY personId, season"
)

PLAYER_PER36_SQL = (
    "SELECT personId, season, minutes, 36.0 * pts / minutes AS pts_per36, "
    "36.0 * reb / minutes AS reb_per36, 36.0 * ast / minutes AS ast_per36 FROM ("
    "SELECT personId, season, sum(numMinutes) AS minutes, sum(points) AS pts, sum(reboundsTotal) AS reb, "
    f"sum(assists) AS ast FROM {_REG} WHERE numMinutes IS NOT NULL GROUP BY personId, season) "
    f"WHERE minutes >= {MIN_PER36_MINUTES}"
)

PLAYER_TEAM_STINTS_SQL = (
    "SELECT personId, season, CAST(len(teams) AS INTEGER) AS team_count, teams FROM ("
    "SELECT personId, season, list_sort(list(DISTINCT playerteamCity || ' ' || playerteamName) "
    "FILTER (WHERE playerteamCity IS NOT NULL AND playerteamName IS NOT NULL)) AS teams "
    f"FROM {_LINES} GROUP BY personId, season) WHERE len(teams) > 1"
)

PLAYER_AGE_PROFILE_SQL = (
    "SELECT age, count(DISTINCT personId) AS players, count(*) AS games, avg(points) AS avg_points FROM ("
    "SELECT r.personId, r.points, CAST(year(d) - year(p.birthdate) - CASE WHEN month(d) < month(p.birthdate) "
    "OR (month(d) = month(p.birthdate) AND day(d) < day(p.birthdate)) THEN 1 ELSE 0 END AS INTEGER) AS age "
    f"FROM (SELECT *, CAST(substr(gameDate, 1, 10) AS DATE) AS d FROM {_REG} "
    f"WHERE {sql_text.tipoff_parses('gameDate')}) r JOIN players p ON r.personId = p.personId) GROUP BY age"
)

PLAYER_ROLLING_POINTS_SQL = (
    "SELECT gameId, personId, home, season, points, "
    "avg(points) OVER w AS rolling_avg, CAST(count(points) OVER w AS INTEGER) AS window_games "
    f"FROM (SELECT *, {sql_text.utc_of_tipoff('gameDate')} AS tip FROM {_PLAYED} "
    f"WHERE {sql_text.tipoff_parses('gameDate')}) "
    "WINDOW w AS (PARTITION BY personId, season ORDER BY tip, gameId ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"
)

PLAYER_CONSISTENCY_SQL = (
    "SELECT personId, season, games, mean_points, sd_points, "
    "CASE WHEN mean_points <> 0 THEN sd_points / mean_points END AS cv FROM ("
    "SELECT personId, season, count(*) AS games, avg(points) AS mean_points, "
    f"stddev_samp(points) AS sd_points FROM {_REG} GROUP BY personId, season) "
    f"WHERE games >= {QUALIFYING_GAMES}"
)

PLAYER_SEASON_PERCENTILE_SQL = (
    "SELECT personId, season, ppg, percent_rank() OVER (PARTITION BY season ORDER BY ppg) AS pct_rank "
    f"FROM (SELECT personId, season, CAST(points AS DOUBLE) / games AS ppg FROM {_SEASON_LINES} "
    f"WHERE games >= {QUALIFYING_GAMES})"
)

ROOKIE_SEASONS_SQL = (
    "SELECT personId, season AS first_season, games, CAST(points AS DOUBLE) / games AS ppg FROM "
    f"{_SEASON_LINES} QUALIFY row_number() OVER (PARTITION BY personId ORDER BY season) = 1"
)

PLAYER_YEAR_OVER_YEAR_SQL = (
    "SELECT a.personId, a.season, a.games, a.ppg, b.ppg AS prev_ppg, a.ppg - b.ppg AS delta FROM "
    f"(SELECT personId, season, games, CAST(points AS DOUBLE) / games AS ppg FROM {_SEASON_LINES}) a "
    f"LEFT JOIN (SELECT personId, season, CAST(points AS DOUBLE) / games AS ppg FROM {_SEASON_LINES}) b "
    "ON a.personId = b.personId AND b.season = a.season - 1"
)

PLAYER_NAME_VARIANTS_SQL = (
    "SELECT v.personId, v.spellings, v.normalized_spellings, p.firstName AS player_first, "
    "p.lastName AS player_last FROM (SELECT personId, count(*) AS spellings, "
    "count(DISTINCT (lower(regexp_replace(nfc_normalize(coalesce(firstName, '')), '^\\s+|\\s+$', '', 'g')), "
    "lower(regexp_replace(nfc_normalize(coalesce(lastName, '')), '^\\s+|\\s+$', '', 'g')))) AS normalized_spellings "
    "FROM (SELECT DISTINCT personId, firstName, lastName FROM player_statistics WHERE personId <> 0) "
    "GROUP BY personId HAVING count(*) > 1) v LEFT JOIN players p ON v.personId = p.personId"
)

ROSTER_COVERAGE_SQL = (
    "SELECT coalesce(b.personId, p.personId) AS personId, p.personId IS NOT NULL AS in_players, "
    "coalesce(b.box_rows, 0) AS box_rows FROM (SELECT personId, count(*) AS box_rows FROM player_statistics "
    "WHERE personId <> 0 GROUP BY personId) b FULL OUTER JOIN (SELECT DISTINCT personId FROM players) p "
    "ON b.personId = p.personId WHERE b.personId IS NULL OR p.personId IS NULL"
)

PLAYER_TEAM_SPLITS_SQL = (
    "SELECT personId, season, team, games, CAST(pts AS DOUBLE) / games AS ppg, "
    "CAST(reb AS DOUBLE) / games AS rpg, CAST(ast AS DOUBLE) / games AS apg, "
    "CAST(count(*) OVER (PARTITION BY personId, season) AS INTEGER) AS team_count FROM ("
    "SELECT personId, season, playerteamCity || ' ' || playerteamName AS team, count(DISTINCT gameId) AS games, "
    f"sum(points) AS pts, sum(reboundsTotal) AS reb, sum(assists) AS ast FROM {_REG} "
    "WHERE playerteamCity IS NOT NULL AND playerteamName IS NOT NULL GROUP BY ALL)"
)

_ADVANCED_SUMS = ", ".join(
    f"CAST(sum({side}.{c}) AS DOUBLE) AS {side}_{k}" for side in "pto" for k, c in ADVANCED_INPUTS.items()
)

PLAYER_ADVANCED_STATS_SQL = f"""
WITH c AS ({sql_text.CURRENT_BOX_SCORES}),
s AS (
  SELECT p.personId, {sql_text.game_season('p.gameId')} AS season, count(DISTINCT p.gameId) AS games, {_ADVANCED_SUMS}
  FROM c AS p
  JOIN c AS t ON t.gameId = p.gameId AND t.personId = 0 AND t.home = p.home
  JOIN c AS o ON o.gameId = p.gameId AND o.personId = 0 AND o.home <> p.home
  WHERE p.personId <> 0 AND p.points IS NOT NULL AND p.numMinutes IS NOT NULL AND {sql_text.game_type('p.gameId')} = 2
  GROUP BY ALL
),
r AS (
  SELECT *, CASE WHEN t_MIN > 0 THEN p_MIN / (t_MIN / 5) END AS share,
    p_FGA + 0.44 * p_FTA + p_TO AS p_plays, t_FGA + 0.44 * t_FTA + t_TO AS t_plays
  FROM s
)
SELECT personId, season, games, p_MIN AS minutes,
  CASE WHEN share * t_plays > 0 THEN 100 * p_plays / (share * t_plays) END AS usage_pct,
  CASE WHEN share * t_FGM - p_FGM > 0 THEN 100 * p_AST / (share * t_FGM - p_FGM) END AS ast_pct,
  CASE WHEN share * (t_OREB + o_DREB) > 0 THEN 100 * p_OREB / (share * (t_OREB + o_DREB)) END AS oreb_pct,
  CASE WHEN share * (t_DREB + o_OREB) > 0 THEN 100 * p_DREB / (share * (t_DREB + o_OREB)) END AS dreb_pct,
  CASE WHEN share * (o_FGA - o_FG3A) > 0 THEN 100 * p_BLK / (share * (o_FGA - o_FG3A)) END AS blk_pct,
  CASE WHEN p_plays > 0 THEN 100 * p_TO / p_plays END AS tov_pct
FROM r
"""
