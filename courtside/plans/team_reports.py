"""Team reports over current games.

Current games keep, per game_id, the delivery with the greatest loaded_at.
Finished games (wl_home, pts_home and pts_away present) give two team-games
each, home and away.  Per-team sequences (streaks, recent form) number each
team's games in a season id with range-partitioned sorts (``positions``), so
a team season, which grows with the data, never has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.expressions import local_datetime, null_if_zero_ratio, season_type_digit
from courtside.functions.metrics import other_side
from courtside.operators.box_scores import TEAM_TOTALS_ID
from courtside.functions.metrics import TEAM_METRICS
from courtside.operators.deliveries import latest_per_key
from courtside.operators.sequence import positions
from courtside.operators.team_games import finished_team_games
from courtside.plans import sql_text, team_seasons
from courtside.plans.team_seasons import team_season_stats_view
from courtside.session import use_utc
from courtside.sources import raw

CLOSE_MARGIN = 5
FORM_GAMES = 10


def current_games(games: DataFrame) -> DataFrame:
    return latest_per_key(games, raw.GAME_KEY)


def _team_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two team-games per finished current game, with results and points."""
    use_utc(spark)
    return finished_team_games(current_games(raw.read_games(spark, source_dir)))


def _wins() -> Column:
    return F.sum(F.col("win").cast("long"))


def splits(tg: DataFrame) -> DataFrame:
    """Home and away records and mean points per team and season id."""
    return tg.groupBy("season_id", "team", "location").agg(
        F.count(F.lit(1)).alias("games"),
        _wins().alias("wins"),
        (F.count(F.lit(1)) - _wins()).alias("losses"),
        F.avg("points_for").alias("avg_points_for"),
        F.avg("points_against").alias("avg_points_against"),
    )


def home_away_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home and away records and mean points per team and season id."""
    return splits(_team_games(spark, source_dir))


def pair_records(tg: DataFrame) -> DataFrame:
    """Records between each ordered pair of teams that met, per season id.

    The home side's result decides a game for both teams, so the two records
    of a pair always mirror each other, even where the away result is missing.
    """
    def side(team: str, opponent: str, own: str, other: str, win: Column) -> Column:
        return F.struct(
            F.col(team).alias("team"), F.col(opponent).alias("opponent"),
            F.col(own).alias("points_for"), F.col(other).alias("points_against"), win.alias("win"),
        )

    home = side("team", "opponent", "points_for", "points_against", F.col("win"))
    away = side("opponent", "team", "points_against", "points_for", ~F.col("win"))
    both = tg.where(F.col("location") == "home").select("season_id", F.inline(F.array(home, away)))
    return both.groupBy("season_id", "team", "opponent").agg(
        F.count(F.lit(1)).alias("games"),
        _wins().alias("wins"),
        (F.count(F.lit(1)) - _wins()).alias("losses"),
        F.sum("points_for").cast("long").alias("points_for"),
        F.sum("points_against").cast("long").alias("points_against"),
    )


def head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records between each ordered pair of teams that met, per season id."""
    return pair_records(_team_games(spark, source_dir))


def conference_table(tg: DataFrame, teams: DataFrame) -> DataFrame:
    """Regular-season conference standings with rank and games behind the leader.

    The team list is a fixed reference list of the league's franchises, so it
    is broadcast.
    """
    regular = tg.where(season_type_digit("season_id") == 2)
    rec = regular.groupBy("season_id", "team").agg(
        _wins().alias("wins"), (F.count(F.lit(1)) - _wins()).alias("losses")
    )
    conf = teams.select(F.col("abbreviation").alias("team"), "conference")
    rec = rec.join(F.broadcast(conf), "team", "left").withColumn(
        "win_pct", F.col("wins") / (F.col("wins") + F.col("losses"))
    )
    part = Window.partitionBy("season_id", "conference")
    ranked = rec.withColumn(
        "conf_rank", F.rank().over(part.orderBy(F.col("win_pct").desc())).cast("int")
    )
    lw = F.max(F.when(F.col("conf_rank") == 1, F.col("wins"))).over(part)
    ranked = ranked.withColumn("_lw", lw)
    ll = F.max(
        F.when((F.col("conf_rank") == 1) & (F.col("wins") == F.col("_lw")), F.col("losses"))
    ).over(part)
    return ranked.withColumn("_ll", ll).select(
        "season_id", "conference", "team", "wins", "losses", "win_pct", "conf_rank",
        (((F.col("_lw") - F.col("wins")) + (F.col("losses") - F.col("_ll"))) / 2.0).alias("games_behind"),
    )


def conference_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regular-season conference standings with rank and games behind the leader."""
    tg = _team_games(spark, source_dir)
    return conference_table(tg, raw.read_teams(spark, source_dir))


def _dated(tg: DataFrame) -> DataFrame:
    return tg.where(F.col("game_date").isNotNull()).withColumn("_date", local_datetime("game_date"))


def streaks(tg: DataFrame) -> DataFrame:
    """Longest runs of consecutive wins and of losses per team and season id.

    Gaps and islands: the difference between a team-game's position in the
    season and its position among games of the same result is constant
    along a run.  Positions come from range-partitioned sorts, so a team
    season is never gathered in one task.
    """
    rows = _dated(tg).select("season_id", "team", "win", "_date", "game_id")
    rows = positions(rows, ["season_id", "team"], ["_date", "game_id"], "_p_all")
    rows = positions(rows, ["season_id", "team", "win"], ["_date", "game_id"], "_p_res")
    runs = (
        rows.withColumn("_run", F.col("_p_all") - F.col("_p_res"))
        .groupBy("season_id", "team", "win", "_run")
        .agg(F.count(F.lit(1)).alias("_len"))
    )
    longest = runs.groupBy("season_id", "team").agg(
        F.sum("_len").alias("games"),
        F.coalesce(F.max(F.when(F.col("win"), F.col("_len"))), F.lit(0)).cast("int").alias("longest_win_streak"),
        F.coalesce(F.max(F.when(~F.col("win"), F.col("_len"))), F.lit(0)).cast("int").alias("longest_loss_streak"),
    )
    return longest.select(
        "season_id", "team", F.col("games").cast("long").alias("games"),
        "longest_win_streak", "longest_loss_streak",
    )


def team_win_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest runs of consecutive wins and of losses per team and season id."""
    return streaks(_team_games(spark, source_dir))


def rolling_form(tg: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Wins in each team's previous ``games`` team-games of the same season id.

    Each team-game's position in its team season comes from ``positions``;
    a team-game then contributes its result to the next ``games`` positions,
    an equi-join with a fixed fan-out instead of a window over the season.
    """
    rows = positions(
        _dated(tg).select("game_id", "team", "season_id", "win", "_date"),
        ["season_id", "team"],
        ["_date", "game_id"],
    )
    spread = rows.select(
        "season_id", "team", "win", F.explode(F.sequence(F.lit(1), F.lit(games))).alias("_k"), "_pos"
    ).select("season_id", "team", "win", (F.col("_pos") + F.col("_k")).alias("_pos"))
    prior = spread.groupBy("season_id", "team", "_pos").agg(
        F.count(F.lit(1)).alias("_games"), F.sum(F.col("win").cast("int")).alias("_wins")
    )
    return rows.join(prior, ["season_id", "team", "_pos"], "left").select(
        "game_id", "team", "season_id",
        F.coalesce(F.col("_games"), F.lit(0)).cast("int").alias("prior_games"),
        F.coalesce(F.col("_wins"), F.lit(0)).cast("int").alias("prior_wins"),
    )


def team_rolling_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wins in each team's previous ten team-games of the same season id."""
    return rolling_form(_team_games(spark, source_dir))


def back_to_back(tg: DataFrame) -> DataFrame:
    """Results on the second night of back-to-backs versus other games.

    A team-game is back-to-back when the team also played the previous
    calendar day.  That is an equi-join on (team, day) against the distinct
    days each team played, which spreads over many keys, rather than a
    window over a team's whole history.
    """
    rows = _dated(tg).withColumn("_day", F.to_date("_date"))
    played_days = rows.select("team", F.date_add("_day", 1).alias("_day")).distinct().withColumn(
        "_b2b", F.lit(True)
    )
    flagged = rows.join(played_days, ["team", "_day"], "left").withColumn(
        "_b2b", F.coalesce(F.col("_b2b"), F.lit(False))
    )
    win = F.col("win").cast("long")
    return flagged.groupBy("season_id", "team").agg(
        F.sum(F.col("_b2b").cast("long")).alias("b2b_games"),
        F.sum(F.when(F.col("_b2b"), win).otherwise(0)).cast("long").alias("b2b_wins"),
        F.sum((~F.col("_b2b")).cast("long")).alias("other_games"),
        F.sum(F.when(~F.col("_b2b"), win).otherwise(0)).cast("long").alias("other_wins"),
    )


def back_to_back_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results on the second night of back-to-backs versus other games."""
    return back_to_back(_team_games(spark, source_dir))


def _finished_games(games: DataFrame) -> DataFrame:
    cur = current_games(games)
    return cur.where(
        F.col("wl_home").isNotNull() & F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()
    )


def margins(games: DataFrame) -> DataFrame:
    """Share of finished games per final-margin bucket and season id."""
    m = F.abs(F.col("pts_home") - F.col("pts_away"))
    bucket = (
        F.when(m == 0, "0").when(m <= 3, "1-3").when(m <= 10, "4-10").when(m <= 20, "11-20").otherwise("21+")
    )
    counts = _finished_games(games).groupBy("season_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("games")
    )
    total = F.sum("games").over(Window.partitionBy("season_id"))
    return counts.withColumn("share", F.col("games") / total)


def margin_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of finished games per final-margin bucket and season id."""
    use_utc(spark)
    return margins(raw.read_games(spark, source_dir))


def season_averages(games: DataFrame, metrics: tuple[str, ...] = TEAM_METRICS) -> DataFrame:
    """League mean of each metric per team-game and season id (unfinished games included).

    Both sides of a game are team-games, so each mean pools the home and
    away columns without exploding rows.
    """
    cur = current_games(games)

    def pooled(m: str) -> Column:
        s = F.coalesce(F.sum(f"{m}_home"), F.lit(0.0)) + F.coalesce(F.sum(f"{m}_away"), F.lit(0.0))
        n = F.count(f"{m}_home") + F.count(f"{m}_away")
        return F.when(n > 0, s / n).alias(f"avg_{m}")

    return cur.groupBy("season_id").agg(F.count(F.lit(1)).alias("games"), *[pooled(m) for m in metrics])


def league_season_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """League mean of each metric per team-game and season id (unfinished games included)."""
    use_utc(spark)
    return season_averages(raw.read_games(spark, source_dir))


def close_games(tg: DataFrame, margin: int = CLOSE_MARGIN) -> DataFrame:
    """Record in games decided by ``margin`` points or fewer."""
    close = F.abs(F.col("points_for") - F.col("points_against")) <= margin
    t = tg.groupBy("season_id", "team").agg(
        F.sum(close.cast("long")).alias("close_games"),
        F.sum((close & F.col("win")).cast("long")).alias("close_wins"),
    )
    return t.withColumn(
        "close_win_pct",
        F.when(F.col("close_games") > 0, F.col("close_wins") / F.col("close_games")),
    )


def close_game_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record in games decided by five points or fewer, per team and season id."""
    return close_games(_team_games(spark, source_dir))


def metric_ranks(team_stats: DataFrame) -> DataFrame:
    """Offence, defence and differential ranks within each season id (ties share)."""
    w = Window.partitionBy("season_id")
    diff = F.col("team_pts").cast("double") - F.col("opponent_pts").cast("double")
    return team_stats.select(
        "season_id", "team", "team_name",
        F.rank().over(w.orderBy(F.col("team_pts").desc_nulls_last())).cast("int").alias("offense_rank"),
        F.rank().over(w.orderBy(F.col("opponent_pts").asc_nulls_last())).cast("int").alias("defense_rank"),
        F.rank().over(w.orderBy(diff.desc_nulls_last())).cast("int").alias("diff_rank"),
    )


def team_metric_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offence, defence and differential ranks within each season id (ties share)."""
    return metric_ranks(team_season_stats_view(spark, source_dir))


def scoring_percentiles(tg: DataFrame, percents: tuple[int, ...] = (10, 50, 90)) -> DataFrame:
    """Exact nearest-rank percentiles of team points per season id.

    Points take few distinct values, so the season's values are first
    counted per (season_id, points); the cumulative count over those few
    rows locates each percentile without sorting the team-games themselves.
    """
    counts = tg.groupBy("season_id", "points_for").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("season_id")
    cum = counts.withColumn("_cum", F.sum("_c").over(w.orderBy("points_for"))).withColumn(
        "_n", F.sum("_c").over(w)
    )
    aggs = [F.count(F.lit(1)).alias("_rows")]
    names = []
    for pct in percents:
        name = f"p{pct}"
        names.append(name)
        # ceil(pct / 100 * n) in integer arithmetic, free of binary rounding
        need = F.floor((F.col("_n") * pct + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col("points_for"))).cast("double").alias(name))
    out = cum.groupBy("season_id").agg(
        F.max("_n").cast("long").alias("n"), *aggs, F.max("points_for").cast("double").alias("max_points")
    )
    return out.select("season_id", "n", *names, "max_points")


def team_scoring_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles of team points per season id."""
    return scoring_percentiles(_team_games(spark, source_dir))



FACTOR_COUNTS = ("fgm", "fga", "fg3m", "fta", "ftm", "oreb", "dreb", "tov")


def four_factors(games: DataFrame, box: DataFrame) -> DataFrame:
    """Shooting, turnover, offensive-rebound and free-throw factors per team season.

    Current finished games give both sides' shooting and rebounds; each
    side's turnovers come from its current team-totals box-score row (person
    id 0), pivoted to one row per game before the join, so the join is one to
    one on game id.  Factors are pooled from season sums: effective field-goal
    rate (fgm + 0.5 * fg3m) / fga, turnover rate tov / (fga + 0.44 * fta +
    tov) over games whose turnovers are known, offensive-rebound rate
    oreb / (oreb + opponent dreb), free-throw rate ftm / fga; the same for
    the opponents.
    """
    finished = current_games(games).where(
        F.col("wl_home").isNotNull() & F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()
    )
    totals = latest_per_key(box.where(F.col("personId") == TEAM_TOTALS_ID), raw.BOX_SCORE_KEY)
    tov = totals.groupBy(F.col("gameId").alias("game_id")).agg(
        F.max(F.when(F.col("home"), F.col("turnovers"))).alias("tov_home"),
        F.max(F.when(~F.col("home"), F.col("turnovers"))).alias("tov_away"),
    )
    rows = finished.join(tov, "game_id", "left")

    def side(s: str) -> Column:
        o = other_side(s)
        own = [F.col(f"{c}_{s}").cast("double").alias(c) for c in FACTOR_COUNTS]
        opp = [F.col(f"{c}_{o}").cast("double").alias(f"opp_{c}") for c in FACTOR_COUNTS]
        return F.struct(F.col(f"team_abbreviation_{s}").alias("team"), *own, *opp)

    tg = rows.select("game_id", "season_id", F.inline(F.array(side("home"), side("away"))))

    def known(c: str, who: str = "") -> Column:
        return F.when(F.col(f"{who}tov").isNotNull(), F.col(f"{who}{c}"))

    sums = tg.groupBy("season_id", "team").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.sum(c).alias(c) for c in FACTOR_COUNTS],
        *[F.sum(f"opp_{c}").alias(f"opp_{c}") for c in FACTOR_COUNTS],
        *[F.sum(known(c)).alias(f"_k_{c}") for c in ("fga", "fta")],
        *[F.sum(known(c, "opp_")).alias(f"_k_opp_{c}") for c in ("fga", "fta")],
    )

    def factors(p: str) -> list[Column]:
        def c(n: str) -> Column:
            return F.col(f"{p}{n}")

        poss = F.col(f"_k_{p}fga") + F.lit(0.44) * F.col(f"_k_{p}fta") + c("tov")
        other = "" if p else "opp_"
        return [
            null_if_zero_ratio(c("fgm") + F.lit(0.5) * c("fg3m"), c("fga")).alias(f"{p}efg_pct"),
            null_if_zero_ratio(c("tov"), poss).alias(f"{p}tov_pct"),
            null_if_zero_ratio(c("oreb"), c("oreb") + F.col(f"{other}dreb")).alias(f"{p}orb_pct"),
            null_if_zero_ratio(c("ftm"), c("fga")).alias(f"{p}ft_rate"),
        ]

    return sums.select("season_id", "team", "games", *factors(""), *factors("opp_"))


def team_four_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four factors per team season, for the team and its opponents."""
    use_utc(spark)
    return four_factors(raw.read_games(spark, source_dir), raw.read_box_scores(spark, source_dir))


# ---------------------------------------------------------------- results stated in SQL

_TG = f"({sql_text.FINISHED_TEAM_GAMES})"
_DATED = f"(SELECT *, CAST(game_date AS TIMESTAMP) AS d FROM {_TG} WHERE game_date IS NOT NULL)"

HOME_AWAY_SPLITS_SQL = (
    "SELECT season_id, team, location, count(*) AS games, CAST(sum(CAST(win AS INTEGER)) AS BIGINT) AS wins, "
    "count(*) - CAST(sum(CAST(win AS INTEGER)) AS BIGINT) AS losses, avg(points_for) AS avg_points_for, "
    f"avg(points_against) AS avg_points_against FROM {_TG} GROUP BY season_id, team, location"
)

HEAD_TO_HEAD_SQL = (
    f"WITH home AS (SELECT * FROM {_TG} WHERE location = 'home'), both_sides AS ("
    "SELECT season_id, team, opponent, points_for, points_against, win FROM home UNION ALL "
    "SELECT season_id, opponent, team, points_against, points_for, NOT win FROM home) "
    "SELECT season_id, team, opponent, count(*) AS games, CAST(sum(CAST(win AS INTEGER)) AS BIGINT) AS wins, "
    "count(*) - CAST(sum(CAST(win AS INTEGER)) AS BIGINT) AS losses, "
    "CAST(sum(points_for) AS BIGINT) AS points_for, CAST(sum(points_against) AS BIGINT) AS points_against "
    "FROM both_sides GROUP BY season_id, team, opponent"
)

CONFERENCE_STANDINGS_SQL = (
    "WITH rec AS (SELECT season_id, team, CAST(sum(CAST(win AS INTEGER)) AS BIGINT) AS wins, "
    "count(*) - CAST(sum(CAST(win AS INTEGER)) AS BIGINT) AS losses "
    f"FROM {_TG} WHERE season_id // 10000 = 2 GROUP BY season_id, team), "
    "c AS (SELECT r.*, t.conference, CAST(r.wins AS DOUBLE) / (r.wins + r.losses) AS win_pct "
    "FROM rec r LEFT JOIN teams t ON r.team = t.abbreviation), "
    "ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY season_id, conference ORDER BY win_pct DESC) AS INTEGER) "
    "AS conf_rank FROM c), "
    "lead AS (SELECT *, max(CASE WHEN conf_rank = 1 THEN wins END) OVER (PARTITION BY season_id, conference) "
    "AS lw FROM ranked), "
    "lead2 AS (SELECT *, max(CASE WHEN conf_rank = 1 AND wins = lw THEN losses END) "
    "OVER (PARTITION BY season_id, conference) AS ll FROM lead) "
    "SELECT season_id, conference, team, wins, losses, win_pct, conf_rank, "
    "((lw - wins) + (losses - ll)) / 2.0 AS games_behind FROM lead2"
)

TEAM_WIN_STREAKS_SQL = (
    "WITH s AS (SELECT *, row_number() OVER (PARTITION BY season_id, team ORDER BY d, game_id) "
    "- row_number() OVER (PARTITION BY season_id, team, win ORDER BY d, game_id) AS run "
    f"FROM {_DATED}), runs AS (SELECT season_id, team, win, run, count(*) AS len FROM s "
    "GROUP BY season_id, team, win, run) "
    "SELECT season_id, team, CAST(sum(len) AS BIGINT) AS games, "
    "CAST(coalesce(max(CASE WHEN win THEN len END), 0) AS INTEGER) AS longest_win_streak, "
    "CAST(coalesce(max(CASE WHEN NOT win THEN len END), 0) AS INTEGER) AS longest_loss_streak "
    "FROM runs GROUP BY season_id, team"
)

TEAM_ROLLING_FORM_SQL = (
    "SELECT game_id, team, season_id, CAST(count(*) OVER w AS INTEGER) AS prior_games, "
    "CAST(coalesce(sum(CAST(win AS INTEGER)) OVER w, 0) AS INTEGER) AS prior_wins "
    f"FROM {_DATED} WINDOW w AS (PARTITION BY season_id, team ORDER BY d, game_id "
    f"ROWS BETWEEN {FORM_GAMES} PRECEDING AND 1 PRECEDING)"
)

BACK_TO_BACK_RESULTS_SQL = (
    f"WITH r AS (SELECT *, CAST(d AS DATE) AS day FROM {_DATED}), "
    "days AS (SELECT DISTINCT team, day + 1 AS day FROM r), "
    "f AS (SELECT r.*, days.team IS NOT NULL AS b2b FROM r LEFT JOIN days ON r.team = days.team AND r.day = days.day) "
    "SELECT season_id, team, CAST(sum(CAST(b2b AS INTEGER)) AS BIGINT) AS b2b_games, "
    "CAST(sum(CASE WHEN b2b AND win THEN 1 ELSE 0 END) AS BIGINT) AS b2b_wins, "
    "CAST(sum(CAST(NOT b2b AS INTEGER)) AS BIGINT) AS other_games, "
    "CAST(sum(CASE WHEN NOT b2b AND win THEN 1 ELSE 0 END) AS BIGINT) AS other_wins "
    "FROM f GROUP BY season_id, team"
)

MARGIN_DISTRIBUTION_SQL = (
    "WITH g AS (SELECT season_id, abs(pts_home - pts_away) AS m FROM (" + sql_text.CURRENT_GAMES + ") "
    "WHERE wl_home IS NOT NULL AND pts_home IS NOT NULL AND pts_away IS NOT NULL), "
    "b AS (SELECT season_id, CASE WHEN m = 0 THEN '0' WHEN m <= 3 THEN '1-3' WHEN m <= 10 THEN '4-10' "
    "WHEN m <= 20 THEN '11-20' ELSE '21+' END AS bucket, count(*) AS games FROM g GROUP BY ALL) "
    "SELECT season_id, bucket, games, games / sum(games) OVER (PARTITION BY season_id) AS share FROM b"
)

LEAGUE_SEASON_AVERAGES_SQL = (
    "SELECT season_id, count(*) AS games, "
    + ", ".join(
        f"CASE WHEN count({m}_home) + count({m}_away) > 0 THEN "
        f"(coalesce(sum({m}_home), 0) + coalesce(sum({m}_away), 0)) / (count({m}_home) + count({m}_away)) END "
        f"AS avg_{m}"
        for m in TEAM_METRICS
    )
    + " FROM (" + sql_text.CURRENT_GAMES + ") GROUP BY season_id"
)

CLOSE_GAME_RECORDS_SQL = (
    "SELECT season_id, team, close_games, close_wins, "
    "CASE WHEN close_games > 0 THEN CAST(close_wins AS DOUBLE) / close_games END AS close_win_pct FROM ("
    f"SELECT season_id, team, CAST(sum(CASE WHEN abs(points_for - points_against) <= {CLOSE_MARGIN} "
    "THEN 1 ELSE 0 END) AS BIGINT) AS close_games, "
    f"CAST(sum(CASE WHEN abs(points_for - points_against) <= {CLOSE_MARGIN} AND win THEN 1 ELSE 0 END) "
    f"AS BIGINT) AS close_wins FROM {_TG} GROUP BY season_id, team)"
)

TEAM_METRIC_RANKS_SQL = (
    "SELECT season_id, team, team_name, "
    "CAST(rank() OVER (PARTITION BY season_id ORDER BY team_pts DESC NULLS LAST) AS INTEGER) AS offense_rank, "
    "CAST(rank() OVER (PARTITION BY season_id ORDER BY opponent_pts ASC NULLS LAST) AS INTEGER) AS defense_rank, "
    "CAST(rank() OVER (PARTITION BY season_id ORDER BY CAST(team_pts AS DOUBLE) - CAST(opponent_pts AS DOUBLE) "
    "DESC NULLS LAST) AS INTEGER) AS diff_rank "
    f"FROM ({team_seasons.TEAM_SEASON_STATS_SQL})"
)

TEAM_SCORING_PERCENTILES_SQL = (
    "WITH v AS (SELECT season_id, points_for AS v, count(*) OVER (PARTITION BY season_id) AS n, "
    "row_number() OVER (PARTITION BY season_id ORDER BY points_for) AS pos FROM " + _TG + ") "
    "SELECT season_id, max(n) AS n, "
    "CAST(min(CASE WHEN pos = (n * 10 + 99) // 100 THEN v END) AS DOUBLE) AS p10, "
    "CAST(min(CASE WHEN pos = (n * 50 + 99) // 100 THEN v END) AS DOUBLE) AS p50, "
    "CAST(min(CASE WHEN pos = (n * 90 + 99) // 100 THEN v END) AS DOUBLE) AS p90, "
    "CAST(max(v) AS DOUBLE) AS max_points FROM v GROUP BY season_id"
)

TEAM_FOUR_FACTORS_SQL = (
    "WITH g AS (SELECT * FROM (" + sql_text.CURRENT_GAMES + ") "
    "WHERE wl_home IS NOT NULL AND pts_home IS NOT NULL AND pts_away IS NOT NULL), "
    "t AS (SELECT gameId AS game_id, max(CASE WHEN home THEN turnovers END) AS tov_home, "
    "max(CASE WHEN NOT home THEN turnovers END) AS tov_away FROM (" + sql_text.CURRENT_BOX_SCORES + ") "
    "WHERE personId = 0 GROUP BY gameId), "
    "r AS (SELECT g.*, t.tov_home, t.tov_away FROM g LEFT JOIN t USING (game_id)), "
    "tg AS ("
    + " UNION ALL ".join(
        "SELECT season_id, team_abbreviation_" + s_ + " AS team, "
        + ", ".join(f"CAST({c}_{s_} AS DOUBLE) AS {c}" for c in FACTOR_COUNTS)
        + ", "
        + ", ".join(f"CAST({c}_{o_} AS DOUBLE) AS opp_{c}" for c in FACTOR_COUNTS)
        + " FROM r"
        for s_, o_ in (("home", "away"), ("away", "home"))
    )
    + "), s AS (SELECT season_id, team, count(*) AS games, "
    + ", ".join(f"sum({c}) AS {c}, sum(opp_{c}) AS opp_{c}" for c in FACTOR_COUNTS)
    + ", sum(CASE WHEN tov IS NOT NULL THEN fga END) AS k_fga, sum(CASE WHEN tov IS NOT NULL THEN fta END) AS k_fta"
    + ", sum(CASE WHEN opp_tov IS NOT NULL THEN opp_fga END) AS k_opp_fga"
    + ", sum(CASE WHEN opp_tov IS NOT NULL THEN opp_fta END) AS k_opp_fta FROM tg GROUP BY season_id, team) "
    "SELECT season_id, team, games, "
    "CASE WHEN fga <> 0 THEN (fgm + 0.5 * fg3m) / fga END AS efg_pct, "
    "CASE WHEN k_fga + 0.44 * k_fta + tov <> 0 THEN tov / (k_fga + 0.44 * k_fta + tov) END AS tov_pct, "
    "CASE WHEN oreb + opp_dreb <> 0 THEN oreb / (oreb + opp_dreb) END AS orb_pct, "
    "CASE WHEN fga <> 0 THEN ftm / fga END AS ft_rate, "
    "CASE WHEN opp_fga <> 0 THEN (opp_fgm + 0.5 * opp_fg3m) / opp_fga END AS opp_efg_pct, "
    "CASE WHEN k_opp_fga + 0.44 * k_opp_fta + opp_tov <> 0 THEN opp_tov / (k_opp_fga + 0.44 * k_opp_fta + opp_tov) END "
    "AS opp_tov_pct, "
    "CASE WHEN opp_oreb + dreb <> 0 THEN opp_oreb / (opp_oreb + dreb) END AS opp_orb_pct, "
    "CASE WHEN opp_fga <> 0 THEN opp_ftm / opp_fga END AS opp_ft_rate FROM s"
)
