"""The league's record book of single-game performances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.expressions import REGULAR_SEASON_DIGIT, game_type_digit, try_instant
from courtside.operators.box_scores import TEAM_TOTALS_ID
from courtside.operators.deliveries import latest_per_key
from courtside.plans import sql_text
from courtside.session import use_utc
from courtside.sources import raw

RECORD_METRICS = ("points", "reboundsTotal", "assists", "steals", "blocks", "threePointersMade")


def record_book(box: DataFrame, metrics: tuple[str, ...] = RECORD_METRICS) -> DataFrame:
    """Every performance that set a record of a metric, the value it beat and when it was beaten itself.

    A value was a record if it was first reached before every higher one.  So
    the history shrinks to one row per metric and value, the first tip-off it
    was reached at, before anything is put in order; performances then join
    the records they set, each one that reached it at that tip-off.
    """
    lines = (
        latest_per_key(box, raw.BOX_SCORE_KEY)
        .where((F.col("personId") != TEAM_TOTALS_ID) & (game_type_digit("gameId") == REGULAR_SEASON_DIGIT))
        .select("gameId", "personId", "home", try_instant("gameDate").alias("set_at"), *metrics)
        .where("set_at is not null")
        .unpivot(["gameId", "personId", "home", "set_at"], list(metrics), "metric", "value")
        .where("value is not null")
    )
    first = lines.groupBy("metric", "value").agg(F.min("set_at").alias("set_at"))
    by_value = Window.partitionBy("metric").orderBy("value")
    higher = by_value.rowsBetween(1, Window.unboundedFollowing)
    records = (
        first.withColumn("broken_at", F.min("set_at").over(higher))
        .where(F.col("broken_at").isNull() | (F.col("set_at") < F.col("broken_at")))
        .withColumn("previous_value", F.lag("value").over(by_value))
    )
    return lines.join(records, ["metric", "value", "set_at"]).select(
        "metric", "gameId", "personId", "home", "set_at", "value", "previous_value", "broken_at"
    )


def league_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every regular-season performance that set a new single-game record."""
    use_utc(spark)
    return record_book(raw.read_box_scores(spark, source_dir))


# ---------------------------------------------------------------- results stated in SQL

LEAGUE_RECORDS_SQL = (
    f"WITH c AS (SELECT *, {sql_text.utc_of_tipoff('gameDate')} AS set_at FROM ({sql_text.CURRENT_LINES}) "
    f"WHERE regular AND {sql_text.tipoff_parses('gameDate')}), "
    "v AS (" + " UNION ALL ".join(
        f"SELECT '{m}' AS metric, gameId, personId, home, set_at, {m} AS value FROM c WHERE {m} IS NOT NULL"
        for m in RECORD_METRICS
    ) + "), "
    "o AS (SELECT *, max(value) OVER (PARTITION BY metric ORDER BY set_at RANGE BETWEEN UNBOUNDED PRECEDING "
    "AND INTERVAL 1 MICROSECOND PRECEDING) AS previous_value, "
    "max(value) OVER (PARTITION BY metric, set_at) AS best FROM v) "
    "SELECT metric, gameId, personId, home, set_at, value, previous_value, "
    "(SELECT min(v.set_at) FROM v WHERE v.metric = o.metric AND v.value > o.value) AS broken_at "
    "FROM o WHERE value = best AND (previous_value IS NULL OR value > previous_value)"
)
