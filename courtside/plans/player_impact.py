"""What a player means to a team: its results with and without them, and ratings beside all others on court."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.expressions import REGULAR_SEASON_DIGIT, season_type_digit, try_instant
from courtside.operators.box_scores import TEAM_TOTALS_ID, played, season_of_game
from courtside.operators.deliveries import latest_per_key
from courtside.operators.sequence import running_totals
from courtside.plans import sql_text
from courtside.session import checkpoint_root, planned_partitions, use_utc
from courtside.sources import raw

TOTALS = ("games", "wins", "margin", "margins")
TEAM = ("season", "team")
UNKNOWN = ("season_id", "personId")
HOME = TEAM_TOTALS_ID  # no player has this id, so the home advantage can be solved for under it


def team_results(current: DataFrame) -> DataFrame:
    """(gameId, home, season, team, tip, win, margin) of every regular-season team game with a usable date."""
    game = Window.partitionBy("gameId")  # two rows each
    other = F.when(F.col("home"), F.max(F.when(~F.col("home"), F.col("points"))).over(game)).otherwise(
        F.max(F.when(F.col("home"), F.col("points"))).over(game)
    )
    return (
        current.where(F.col("personId") == TEAM_TOTALS_ID)
        .select(
            "gameId",
            "home",
            "season",
            F.concat_ws(" ", "playerteamCity", "playerteamName").alias("team"),
            try_instant("gameDate").alias("tip"),
            "win",
            (F.col("points") - other).alias("margin"),
        )
        .where("tip is not null")
    )


def with_and_without(box: DataFrame) -> DataFrame:
    """Per player, season and team: the team's games from the player's first to last one, with and without them.

    Running totals over each team's season give what happened between any two
    tip-offs by a subtraction, so no game is paired with a player who missed it.
    """
    current = season_of_game(latest_per_key(box, raw.BOX_SCORE_KEY)).where("regular")
    results = team_results(current)
    sums = [
        F.count("*").alias("games"),
        F.count_if("win").alias("wins"),
        F.coalesce(F.sum("margin"), F.lit(0)).alias("margin"),
        F.count("margin").alias("margins"),
    ]
    appearances = played(current).select("gameId", "home", "personId").join(results, ["gameId", "home"])
    present = appearances.groupBy("personId", *TEAM).agg(*sums, F.min("tip").alias("first"), F.max("tip").alias("last"))
    tips = running_totals(results.groupBy(*TEAM, "tip").agg(*sums), TEAM, ["tip"], TOTALS).checkpoint()
    start = tips.select(*TEAM, F.col("tip").alias("first"), *[(F.col(f"_cum_{t}") - F.col(t)).alias(f"before_{t}") for t in TOTALS])
    end = tips.select(*TEAM, F.col("tip").alias("last"), *[F.col(f"_cum_{t}").alias(f"until_{t}") for t in TOTALS])

    def missed(total: str) -> Column:
        return F.col(f"until_{total}") - F.col(f"before_{total}") - F.col(total)

    def mean(total: Column, n: Column) -> Column:
        return F.when(n > 0, total.cast("double") / n)

    return (
        present.join(start, [*TEAM, "first"])
        .join(end, [*TEAM, "last"])
        .select(
            "personId",
            *TEAM,
            F.col("games").alias("games_with"),
            F.col("wins").alias("wins_with"),
            mean(F.col("margin"), F.col("margins")).alias("margin_with"),
            missed("games").alias("games_without"),
            missed("wins").alias("wins_without"),
            mean(missed("margin"), missed("margins")).alias("margin_without"),
        )
    )


def player_absence_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """A team's regular-season results with and without each of its players, while they belonged to it."""
    use_utc(spark)
    return with_and_without(raw.read_box_scores(spark, source_dir))


# ---------------------------------------------------------------- ratings


def court_shares(games: DataFrame, box: DataFrame) -> DataFrame:
    """(season_id, game_id, personId, minutes, margin, x): who was on court in each regular-season game.

    ``x`` is the part of the game that a player was on court, negative for the
    away side.  Games count if both final scores and minutes of both sides are known.
    """
    lines = latest_per_key(box.where(F.col("personId") != TEAM_TOTALS_ID), raw.BOX_SCORE_KEY).where("numMinutes > 0")
    kept = latest_per_key(games, raw.GAME_KEY).where(season_type_digit("season_id") == REGULAR_SEASON_DIGIT)
    margins = kept.select("season_id", "game_id", "game_minutes", (F.col("pts_home") - F.col("pts_away")).alias("margin"))
    sides = lines.groupBy(F.col("gameId").alias("game_id")).agg(F.min("home").alias("first"), F.max("home").alias("last"))
    known = margins.where("margin is not null").join(sides.where("first != last").select("game_id"), "game_id")
    share = F.col("numMinutes") / (F.col("game_minutes") / 5)
    rows = lines.select(F.col("gameId").alias("game_id"), "personId", "home", "numMinutes").join(known, "game_id")
    return rows.select(
        "season_id", "game_id", "personId", F.col("numMinutes").alias("minutes"), "margin",
        F.when(F.col("home"), share).otherwise(-share).alias("x"),
    )


def dealt_by(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` stored by ``keys``, so that joins on just these keys leave them where they are."""
    with planned_partitions(rows.sparkSession):
        return rows.repartition(*keys).sortWithinPartitions(*keys).checkpoint()


def solve_ridge(rows: DataFrame, targets: DataFrame, penalty: float, tolerance: float, most_steps: int = 500) -> DataFrame:
    """(season_id, personId, value) minimising the squared errors of each season plus ``penalty`` times the squares.

    ``rows(season_id, game_id, personId, x)`` are the entries of a sparse
    matrix, ``targets(game_id, margin)`` what its rows should sum to.  The
    home advantage bears no penalty.  Conjugate gradients: a step joins the
    entries with the current direction and adds up twice, by game and by player, so nothing
    but a few sums per season passes through the driver.  The entries are stored
    once by player and once by game, so a step shuffles only sums.  A season is done
    when no value can be off by more than about ``tolerance``.
    """
    of_player, of_game = dealt_by(rows, *UNKNOWN), dealt_by(rows, "game_id")
    held = F.when(F.col("personId") == HOME, 0.0).otherwise(penalty)
    start = of_game.join(targets, "game_id").groupBy(*UNKNOWN).agg(
        F.sum(F.col("x") * F.col("margin")).alias("rest"), (F.sum(F.col("x") ** 2)).alias("diagonal")
    )
    state = start.withColumns({"diagonal": F.col("diagonal") + held, "value": F.lit(0.0)})
    state = state.withColumn("step", F.col("rest") / F.col("diagonal")).checkpoint()
    rest, image, step, scale = (F.col(c) for c in ("rest", "image", "step", "diagonal"))
    for _ in range(most_steps):
        by_game = of_player.join(state.select(*UNKNOWN, "step"), [*UNKNOWN]).groupBy("game_id").agg(F.sum(F.col("x") * step).alias("t"))
        images = of_game.join(by_game, "game_id").groupBy(*UNKNOWN).agg(F.sum(F.col("x") * F.col("t")).alias("image"))
        state = state.join(images, [*UNKNOWN]).withColumn("image", image + held * step).checkpoint()
        sums = state.groupBy("season_id").agg(
            F.sum(rest * rest).alias("left"),
            F.sum(rest * rest / scale).alias("own"),
            F.sum(step * image).alias("curve"),
            F.sum(rest * image / scale).alias("mixed"),
            F.sum(image * image / scale).alias("bent"),
        )
        moves = {}
        for r in sums.collect():
            open_season = r.left > (tolerance * penalty) ** 2 and r.curve > 0
            length = r.own / r.curve if open_season else 0.0
            turn = max(r.own - 2 * length * r.mixed + length**2 * r.bent, 0.0) / r.own if open_season else 0.0
            moves[r.season_id] = (length, turn)
        if not any(length for length, _ in moves.values()):
            break
        # a league has a few dozen season ids
        length, turn = (
            F.create_map(*[F.lit(v) for season, move in moves.items() for v in (season, move[k])])[F.col("season_id")]
            for k in (0, 1)
        )
        state = state.select(
            *UNKNOWN, "diagonal",
            (F.col("value") + length * step).alias("value"),
            (rest - length * image).alias("rest"),
            ((rest - length * image) / scale + turn * step).alias("step"),
        )
    return state.select(*UNKNOWN, "value")


def rate_impact(games: DataFrame, box: DataFrame, penalty: float = 10.0, tolerance: float = 0.002) -> DataFrame:
    """Games, minutes and impact of each player per regular season.

    The impact is what a player on court all game adds to the final margin,
    beside teammates, opponents and the home advantage, drawn towards zero by ``penalty``.
    """
    shares = court_shares(games, box).checkpoint()
    targets = shares.groupBy("season_id", "game_id").agg(F.first("margin").alias("margin"))
    home = targets.select("season_id", "game_id", F.lit(HOME).cast("long").alias("personId"), F.lit(1.0).alias("x"))
    rows = shares.select("season_id", "game_id", "personId", "x").union(home)
    impact = solve_ridge(rows, targets.select("game_id", "margin"), penalty, tolerance)
    played_in = shares.groupBy(*UNKNOWN).agg(F.count_distinct("game_id").alias("games"), F.sum("minutes").alias("minutes"))
    return played_in.join(impact, [*UNKNOWN]).withColumnRenamed("value", "impact")


def player_impact_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every player's effect on the final margin per regular season."""
    use_utc(spark)
    checkpoint_root(spark)
    return rate_impact(raw.read_games(spark, source_dir), raw.read_box_scores(spark, source_dir))


# ---------------------------------------------------------------- results stated in SQL

PLAYER_ABSENCE_IMPACT_SQL = (
    f"WITH b AS (SELECT *, {sql_text.game_season('gameId')} AS season FROM ({sql_text.CURRENT_BOX_SCORES}) "
    f"WHERE {sql_text.game_type('gameId')} = 2), "
    "t AS (SELECT o.gameId, o.home, o.season, o.playerteamCity || ' ' || o.playerteamName AS team, o.win, "
    f"{sql_text.utc_of_tipoff('o.gameDate')} AS tip, o.points - x.points AS margin FROM b o LEFT JOIN b x "
    "ON x.gameId = o.gameId AND x.home <> o.home AND x.personId = 0 "
    f"WHERE o.personId = 0 AND {sql_text.tipoff_parses('o.gameDate')}), "
    "p AS (SELECT b.personId, t.* FROM b JOIN t USING (gameId, home) WHERE b.personId <> 0 AND b.points IS NOT NULL), "
    "span AS (SELECT personId, season, team, min(tip) AS a, max(tip) AS z FROM p GROUP BY ALL), "
    "r AS (SELECT s.personId, s.season, s.team, t.win, t.margin, p.gameId IS NOT NULL AS here FROM span s "
    "JOIN t ON t.season = s.season AND t.team = s.team AND t.tip BETWEEN s.a AND s.z "
    "LEFT JOIN p ON p.personId = s.personId AND p.gameId = t.gameId AND p.home = t.home) "
    "SELECT personId, season, team, "
    + ", ".join(
        f"count(*) FILTER ({c}) AS games_{n}, count(*) FILTER ({c} AND win) AS wins_{n}, avg(margin) FILTER ({c}) AS margin_{n}"
        for n, c in (("with", "here"), ("without", "NOT here"))
    )
    + " FROM r GROUP BY personId, season, team"
)
