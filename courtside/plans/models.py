"""Models trained with Spark ML on features built from the feeds.

* home_win_model: logistic regression on pre-game form (season-to-date
  record and margin of both teams, and last season's record), trained on
  earlier regular seasons and scored on the latest one.
* player_points_forecast: linear regression from a player's season lines
  to the next season's points per game, scored for the latest season.
* player_archetypes: k-means clusters of player seasons on per-36 rates and
  shot mix.

Features are window aggregates over earlier games only, computed by Spark;
training and scoring are distributed Spark ML estimators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.expressions import local_datetime, season_type_digit
from courtside.operators.sequence import running_totals
from courtside.operators.team_games import finished_team_games
from courtside.plans.player_reports import current_player_lines, regular_played, whole_years
from courtside.plans.team_reports import current_games
from courtside.session import checkpoint_root, use_utc
from courtside.sources import raw

SEED = 7
MIN_GAMES = 10
ARCHETYPES = 6
MIN_ARCHETYPE_MINUTES = 200.0


def computed_once(features: DataFrame) -> DataFrame:
    """Write the small feature table, so that fitting and scoring do not go back to the feed."""
    checkpoint_root(features.sparkSession)
    return features.checkpoint()


# ---------------------------------------------------------------- home win


def pregame_form(team_games: DataFrame) -> DataFrame:
    """Per team-game: record and mean margin over the team's earlier dates this season id.

    Results are summed per team and day, running totals over days come from
    ``running_totals`` (no team season gathered in one task), and the day's
    own results are subtracted, so neither the game itself nor another game
    the same day contributes.
    """
    tg = team_games.where(F.col("game_date").isNotNull()).withColumn(
        "_day", F.unix_date(F.to_date(local_datetime("game_date")))
    )
    days = tg.groupBy("season_id", "team", "_day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("win").cast("long")).alias("_w"),
        F.sum(F.col("points_for") - F.col("points_against")).alias("_m"),
    )
    cum = running_totals(days, ["season_id", "team"], ["_day"], ["_n", "_w", "_m"])
    prior = cum.select(
        "season_id", "team", "_day",
        (F.col("_cum__n") - F.col("_n")).alias("prior_games"),
        (F.col("_cum__w") - F.col("_w")).alias("_pw"),
        (F.col("_cum__m") - F.col("_m")).alias("_pm"),
    )
    has = F.col("prior_games") > 0
    return tg.join(prior, ["season_id", "team", "_day"]).select(
        "game_id", "season_id", "team", "location", "win",
        "prior_games",
        F.when(has, F.col("_pw") / F.col("prior_games")).otherwise(0.5).alias("prior_win_pct"),
        F.when(has, F.col("_pm") / F.col("prior_games")).otherwise(0.0).alias("prior_margin"),
    )


def last_season_record(team_games: DataFrame) -> DataFrame:
    """Each team's win rate in a season id, keyed to the following season id."""
    return team_games.groupBy("season_id", "team").agg(
        F.avg(F.col("win").cast("double")).alias("last_win_pct")
    ).select((F.col("season_id") + 1).alias("season_id"), "team", "last_win_pct")


def game_features(games: DataFrame) -> DataFrame:
    """One row per finished regular-season game: label and pre-game features."""
    tg = finished_team_games(current_games(games)).where(season_type_digit("season_id") == 2)
    form = pregame_form(tg).join(last_season_record(tg), ["season_id", "team"], "left").withColumn(
        "last_win_pct", F.coalesce("last_win_pct", F.lit(0.5))
    )
    cols = ["prior_games", "prior_win_pct", "prior_margin", "last_win_pct"]
    home = form.where(F.col("location") == "home").select(
        "game_id", "season_id", F.col("win").cast("double").alias("label"),
        *[F.col(c).alias(f"h_{c}") for c in cols],
    )
    away = form.where(F.col("location") == "away").select(
        "game_id", *[F.col(c).alias(f"a_{c}") for c in cols]
    )
    # games without a date have no earlier games to draw form from: theirs is neutral
    undated = tg.where((F.col("location") == "home") & F.col("game_date").isNull()).select(
        "game_id", "season_id", F.col("win").cast("double").alias("label"),
        *[F.lit(0.0).alias(c) for c in HOME_FEATURES],
    )
    g = home.join(away, "game_id")

    def rel(p: str):
        # early-season form is noisy: weight it by how many games it rests on
        return F.least(F.col(f"{p}_prior_games") / 20.0, F.lit(1.0))

    return g.select(
        "game_id", "season_id", "label",
        (F.col("h_prior_win_pct") - F.col("a_prior_win_pct")).alias("d_win_pct"),
        (F.col("h_prior_margin") * rel("h") - F.col("a_prior_margin") * rel("a")).alias("d_margin"),
        (F.col("h_last_win_pct") - F.col("a_last_win_pct")).alias("d_last_win_pct"),
        (F.col("h_prior_win_pct") * rel("h") - F.col("a_prior_win_pct") * rel("a")).alias("d_form"),
    ).unionByName(undated)


HOME_FEATURES = ["d_win_pct", "d_margin", "d_last_win_pct", "d_form"]


def predict_home_wins(games: DataFrame, scored_season_id: int | None = None) -> DataFrame:
    feats = computed_once(game_features(games))
    if scored_season_id is None:
        scored_season_id = feats.agg(F.max("season_id")).first()[0]
    train = feats.where(F.col("season_id") < scored_season_id)
    scored = feats.where(F.col("season_id") == scored_season_id)
    # one win and one loss between even teams: what is believed before any game is seen
    prior = [(label, *[0.0] * len(HOME_FEATURES)) for label in (0.0, 1.0)]
    train = train.select("label", *HOME_FEATURES).union(games.sparkSession.createDataFrame(prior))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=HOME_FEATURES, outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.001),
        ]
    ).fit(train)
    return model.transform(scored).select(
        "game_id", vector_to_array("probability")[1].alias("p_home_win")
    )


def home_win_model(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return predict_home_wins(raw.read_games(spark, source_dir))


# ---------------------------------------------------------------- points forecast


def player_season_features(box: DataFrame, players: DataFrame) -> DataFrame:
    """Per (personId, season) regular-season line: games, ppg and rate features."""
    rows = regular_played(current_player_lines(box))
    per = rows.groupBy("personId", "season").agg(
        F.count_distinct("gameId").alias("games"),
        F.sum("points").alias("_pts"),
        F.sum("numMinutes").alias("_min"),
        F.sum("fieldGoalsAttempted").alias("_fga"),
        F.sum("freeThrowsAttempted").alias("_fta"),
    )
    per = per.select(
        "personId", "season", "games",
        (F.col("_pts") / F.col("games")).alias("ppg"),
        F.coalesce(F.col("_min") / F.col("games"), F.lit(0.0)).alias("mpg"),
        F.coalesce((F.col("_fga") + 0.44 * F.col("_fta")) / F.col("games"), F.lit(0.0)).alias("tspg"),
    )
    born = players.select("personId", "birthdate")
    # age on 1 February of the season, mid-way through it
    mid = F.make_date(F.col("season") + 1, F.lit(2), F.lit(1))
    return per.join(born, "personId", "left").withColumn(
        "age", F.coalesce(whole_years(F.col("birthdate"), mid).cast("double"), F.lit(27.0))
    ).drop("birthdate")


def forecast_frame(features: DataFrame) -> DataFrame:
    """Season t's line (and t-1's ppg) next to season t+1's ppg."""
    prev = features.select(
        "personId", (F.col("season") + 1).alias("season"), F.col("ppg").alias("prev_ppg")
    )
    nxt = features.select(
        "personId", (F.col("season") - 1).alias("season"),
        F.col("ppg").alias("label"), F.col("games").alias("next_games"),
    )
    return (
        features.join(prev, ["personId", "season"], "left")
        .withColumn("prev_ppg", F.coalesce("prev_ppg", "ppg"))
        .join(nxt, ["personId", "season"], "left")
    )


FORECAST_FEATURES = ["ppg", "prev_ppg", "mpg", "tspg", "games", "age"]


def forecast_points(box: DataFrame, players: DataFrame, target_season: int | None = None) -> DataFrame:
    """Predicted points per game in ``target_season`` for returning players.

    Training pairs are (season t, season t+1) with t+1 before the target, so
    no target-season value is ever an input.
    """
    frame = forecast_frame(computed_once(player_season_features(box, players)))
    if target_season is None:
        target_season = frame.agg(F.max("season")).first()[0]
    base = target_season - 1
    earlier = frame.where((F.col("season") + 1 < target_season) & F.col("label").isNotNull())
    scored = frame.where(
        (F.col("season") == base) & (F.col("games") >= MIN_GAMES) & (F.col("next_games") >= MIN_GAMES)
    )
    # a few players who score as before: what is believed before any pair of seasons is seen
    prior = [(p, p, 20.0, p, 60.0, 27.0, p) for p in (0.0, 10.0, 20.0, 30.0)]
    train = (
        earlier.where((F.col("games") >= MIN_GAMES) & (F.col("next_games") >= MIN_GAMES))
        .select(*FORECAST_FEATURES, "label")
        .union(box.sparkSession.createDataFrame(prior))
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
            LinearRegression(regParam=0.01, elasticNetParam=0.0),
        ]
    ).fit(train)
    return model.transform(scored).select(
        "personId", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_ppg")
    )


def player_points_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted points per game in the latest season for returning players."""
    use_utc(spark)
    return forecast_points(raw.read_box_scores(spark, source_dir), raw.read_players(spark, source_dir))


# ---------------------------------------------------------------- archetypes


ARCHETYPE_FEATURES = [
    "pts_per36", "reb_per36", "ast_per36", "stl_per36", "blk_per36", "three_share", "ft_rate",
]


def archetype_features(box: DataFrame, min_minutes: float = MIN_ARCHETYPE_MINUTES) -> DataFrame:
    rows = regular_played(current_player_lines(box)).where(F.col("numMinutes").isNotNull())
    t = rows.groupBy("personId", "season").agg(
        F.sum("numMinutes").alias("minutes"),
        *[
            F.coalesce(F.sum(c), F.lit(0)).alias(c)
            for c in (
                "points", "reboundsTotal", "assists", "steals", "blocks",
                "fieldGoalsAttempted", "threePointersAttempted", "freeThrowsAttempted",
            )
        ],
    ).where(F.col("minutes") >= min_minutes)

    def per36(c: str):
        return F.lit(36.0) * F.col(c) / F.col("minutes")

    fga = F.col("fieldGoalsAttempted")
    return t.select(
        "personId", "season", "minutes",
        per36("points").alias("pts_per36"),
        per36("reboundsTotal").alias("reb_per36"),
        per36("assists").alias("ast_per36"),
        per36("steals").alias("stl_per36"),
        per36("blocks").alias("blk_per36"),
        F.when(fga > 0, F.col("threePointersAttempted") / fga).otherwise(0.0).alias("three_share"),
        F.when(fga > 0, F.col("freeThrowsAttempted") / fga).otherwise(0.0).alias("ft_rate"),
    )


def cluster_archetypes(box: DataFrame, k: int = ARCHETYPES, seed: int = SEED) -> DataFrame:
    """Player seasons of 200 minutes or more, with a k-means cluster id over standardised style features.

    Shorter seasons are left out: rates over so few minutes say little about style.
    """
    feats = computed_once(archetype_features(box))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=ARCHETYPE_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="archetype"),
        ]
    ).fit(feats)
    return model.transform(feats).select(
        "personId", "season", "minutes", *ARCHETYPE_FEATURES, F.col("archetype").cast("int")
    )


def player_archetypes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player seasons of 200 minutes or more, with a k-means cluster id over standardised style features.

    Shorter seasons are left out: rates over so few minutes say little about style.
    """
    use_utc(spark)
    return cluster_archetypes(raw.read_box_scores(spark, source_dir))
