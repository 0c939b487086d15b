"""Players' true shooting percentages, estimated from small samples."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.expressions import REGULAR_SEASON_DIGIT, game_type_digit, start_year_of_game
from courtside.operators.box_scores import TEAM_TOTALS_ID
from courtside.operators.deliveries import latest_per_key
from courtside.session import use_utc
from courtside.sources import raw

SHOTS = {"FG": "fieldGoals", "3P": "threePointers", "FT": "freeThrows"}
WEIGHTS = (1e-7, 1e10)  # least and greatest a + b that are told apart from their limits


def shot_totals(box: DataFrame) -> DataFrame:
    """(season, personId, shot, made, attempts) over current regular-season box scores with credible counts."""
    lines = latest_per_key(box, raw.BOX_SCORE_KEY).where(
        (F.col("personId") != TEAM_TOTALS_ID) & (game_type_digit("gameId") == REGULAR_SEASON_DIGIT)
    )
    shots = F.array(
        *[
            F.struct(F.lit(s).alias("shot"), F.col(f"{c}Made").alias("made"), F.col(f"{c}Attempted").alias("attempts"))
            for s, c in SHOTS.items()
        ]
    )
    return (
        lines.select(start_year_of_game("gameId").alias("season"), "personId", F.inline(shots))
        .where("0 <= made and made <= attempts")
        .groupBy("season", "personId", "shot")
        .agg(F.sum("made").alias("made"), F.sum("attempts").alias("attempts"))
        .where("attempts > 0")
    )


def likeliest_prior(made: np.ndarray, missed: np.ndarray, attempts: np.ndarray) -> tuple[float, float]:
    """Mean and weight (a + b) of the Beta distribution that makes the players' shots likeliest.

    Entry i of each array is the number of players with more than i made,
    missed or attempted shots, which is all that the likelihood depends on.
    The weight is 0 or infinite where the likelihood has no finite maximum,
    infinite also if it is level.
    """
    total = made.sum() / attempts.sum()
    if total in (0.0, 1.0):
        return total, np.inf
    i, j, k = (np.arange(len(x)) for x in (made, missed, attempts))

    def best_mean(weight: np.ndarray) -> np.ndarray:
        # for a given weight the likelihood is concave in the mean: halve on the sign of its slope
        low, high = np.zeros_like(weight), np.ones_like(weight)
        for _ in range(60):
            mean = (low + high) / 2
            a, b = (mean * weight)[:, None], ((1 - mean) * weight)[:, None]
            up = (made / (a + i)).sum(1) > (missed / (b + j)).sum(1)
            low, high = np.where(up, mean, low), np.where(up, high, mean)
        return (low + high) / 2

    def likelihood(weight: np.ndarray, mean: np.ndarray) -> np.ndarray:
        # each factor relative to a fixed rate, so that great weights don't cancel digits
        w = weight[:, None]
        a, b = mean[:, None], 1 - mean[:, None]
        rising = (made * np.log((a + i / w))).sum(1) + (missed * np.log(b + j / w)).sum(1)
        return rising - (attempts * np.log1p(k / w)).sum(1)

    low, high = np.log(WEIGHTS)
    for _ in range(12):
        grid = np.linspace(low, high, 41)
        means = best_mean(np.exp(grid))
        values = likelihood(np.exp(grid), means)
        # the greatest weight among equals
        at = np.flatnonzero(values >= values.max() - 1e-9 * max(1.0, abs(values.max()) * 1e-3))[-1]
        low, high = grid[max(at - 1, 0)], grid[min(at + 1, 40)]
    weight, mean = float(np.exp(grid[at])), float(means[at])
    if weight > WEIGHTS[1] / 10:
        return total, np.inf
    return mean, 0.0 if weight < WEIGHTS[0] * 10 else weight


def _fit(tails: pd.DataFrame) -> pd.DataFrame:
    def more_than(kind: str) -> np.ndarray:
        rows = tails[tails["kind"] == kind]
        if rows.empty:
            return np.zeros(0)
        players = np.bincount(rows["size"], weights=rows["players"])
        return players[::-1].cumsum()[::-1][1:]

    mean, weight = likeliest_prior(more_than("made"), more_than("missed"), more_than("attempts"))
    return tails[["season", "shot"]].head(1).assign(mean=mean, weight=weight)


def estimate_shooting(box: DataFrame) -> DataFrame:
    """Each player's percentage per regular season and kind of shot, and what it says about their true one.

    Rates are taken to follow a Beta distribution over the league's players,
    fitted per season and shot; a player's estimate is the mean of their rate
    given their shots.  The fit needs only how many players have each number
    of shots, so its input is bounded by the shots one player takes in a
    season, however many players there are.
    """
    totals = shot_totals(box)
    sizes = (
        totals.withColumn("missed", F.col("attempts") - F.col("made"))
        .unpivot(["season", "shot"], ["made", "missed", "attempts"], "kind", "size")
        .groupBy("season", "shot", "kind", "size")
        .agg(F.count(F.lit(1)).alias("players"))
    )
    priors = sizes.groupBy("season", "shot").applyInPandas(_fit, "season int, shot string, mean double, weight double")
    percentage = F.col("made") / F.col("attempts")
    drawn = (F.col("made") + F.col("mean") * F.col("weight")) / (F.col("attempts") + F.col("weight"))
    return totals.join(priors, ["season", "shot"]).select(
        "season",
        "personId",
        "shot",
        "made",
        "attempts",
        percentage.alias("percentage"),
        F.when(F.col("weight") == float("inf"), F.col("mean")).otherwise(drawn).alias("estimate"),
    )


def shooting_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every player's estimated true shooting percentages per regular season."""
    use_utc(spark)
    return estimate_shooting(raw.read_box_scores(spark, source_dir))
