"""Models meet their held-out quality bounds; clusters are reproducible."""

from __future__ import annotations

import os

import pytest

from courtside.plans import models
from courtside.plans.sql_text import CURRENT_GAMES, REGULAR_PLAYED
from tests.compare import duck
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="module")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_home_win_model_beats_base_rate(spark, sf01):
    pred = models.home_win_model(spark, sf01).toPandas()
    g = duck(sf01).execute(
        f"SELECT game_id, season_id, CASE WHEN wl_home = 'W' THEN 1.0 ELSE 0.0 END AS y FROM ({CURRENT_GAMES}) "
        "WHERE wl_home IS NOT NULL AND pts_home IS NOT NULL AND pts_away IS NOT NULL AND season_id // 10000 = 2"
    ).df()
    latest = g.season_id.max()
    train, scored = g[g.season_id < latest], g[g.season_id == latest]
    m = scored.merge(pred, on="game_id")
    assert len(m) == len(scored) == len(pred)
    assert pred.p_home_win.between(0, 1).all()
    brier = ((m.p_home_win - m.y) ** 2).mean()
    base = ((train.y.mean() - scored.y) ** 2).mean()
    assert brier <= 0.98 * base


def test_points_forecast_beats_last_season(spark, sf001):
    fc = models.player_points_forecast(spark, sf001).toPandas()
    lines = duck(sf001).execute(
        "SELECT personId, season, count(DISTINCT gameId) AS games, sum(points) / count(DISTINCT gameId) AS ppg "
        f"FROM ({REGULAR_PLAYED}) GROUP BY ALL"
    ).df()
    last = lines.season.max()
    a = lines[(lines.season == last - 1) & (lines.games >= 10)][["personId", "ppg"]].rename(columns={"ppg": "prev"})
    b = lines[(lines.season == last) & (lines.games >= 10)][["personId", "ppg"]].rename(columns={"ppg": "actual"})
    m = a.merge(b, on="personId").merge(fc, on="personId")
    assert len(m) == len(fc) >= 50
    assert (fc.predicted_ppg >= 0).all()
    assert (m.predicted_ppg - m.actual).abs().mean() <= 1.1 * (m.prev - m.actual).abs().mean()


def test_archetypes_are_reproducible(spark, sf001):
    a = models.player_archetypes(spark, sf001).toPandas().sort_values(["personId", "season"])
    b = models.player_archetypes(spark, sf001).toPandas().sort_values(["personId", "season"])
    assert list(a.archetype) == list(b.archetype)
    assert a.archetype.between(0, models.ARCHETYPES - 1).all()
    assert not a.duplicated(["personId", "season"]).any()


def test_archetypes_separate_styles(spark, sf001):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    out = models.player_archetypes(spark, sf001)
    assert out.select("archetype").distinct().count() == models.ARCHETYPES
    vec = VectorAssembler(inputCols=models.ARCHETYPE_FEATURES, outputCol="_raw").transform(out)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    silhouette = ClusteringEvaluator(predictionCol="archetype", featuresCol="features").evaluate(scaled)
    assert silhouette > 0.1


def test_home_win_model_keeps_scored_games_without_a_date(spark, odd_dir):
    from courtside.plans import models
    from courtside.sources import raw

    games = raw.read_games(spark, odd_dir)
    season = models.game_features(games).agg({"season_id": "max"}).first()[0]
    undated = games.where(f"season_id = {season} and game_date is null and wl_home is not null").select("game_id")
    found = models.predict_home_wins(games, season).select("game_id")
    assert undated.exceptAll(found).count() == 0 and undated.count() > 0
