"""Groups of teammates who often win together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.box_scores import played
from courtside.operators.deliveries import latest_per_key
from courtside.plans import sql_text
from courtside.session import checkpoint_root, use_utc
from courtside.sources import raw

MIN_WINS = 10
LARGEST_GROUP = 5


def frequent_groups(box: DataFrame, min_wins: int = MIN_WINS, largest: int = LARGEST_GROUP) -> DataFrame:
    """(players, group_size, games, wins) of every group of 2 to ``largest`` players with ``min_wins`` wins together.

    Groups grow by one player at a time: a group can only have enough wins if
    the one it grew from has.  A side of a game is one row per group still in
    question, holding the group's ids in ascending order and the teammates
    with higher ids, so a group grows without meeting the other rows of its game.
    Counts are added up before they are shuffled, and a group that plays in a
    great part of all games is no hot key.
    """
    checkpoint_root(box.sparkSession)
    lines = played(latest_per_key(box, raw.BOX_SCORE_KEY))
    winners = lines.groupBy("personId").agg(F.count_if("win").alias("wins")).where(F.col("wins") >= min_wins)
    sides = (
        lines.select("gameId", "home", "personId", "win")
        .join(winners.select("personId"), "personId", "left_semi")
        .groupBy("gameId", "home")
        .agg(F.array_sort(F.collect_list(F.struct("personId", "win"))).alias("rest"))  # one team in one game
    )
    grown = sides.select(F.array().cast("array<bigint>").alias("players"), F.lit(True).alias("win"), "rest")
    levels = []
    for size in range(1, largest + 1):
        grown = grown.select("players", F.col("win").alias("won"), "rest", F.posexplode("rest").alias("at", "next")).select(
            F.concat("players", F.array("next.personId")).alias("players"),
            (F.col("won") & F.col("next.win")).alias("win"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        )
        if size == 1:
            continue
        if size < largest:  # the largest groups are only counted
            grown = grown.checkpoint()
        counted = grown.groupBy("players").agg(F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins"))
        frequent = counted.where(F.col("wins") >= min_wins).checkpoint()
        levels.append(frequent.select("players", F.lit(size).alias("group_size"), "games", "wins"))
        grown = grown.where(F.size("rest") > 0).join(frequent.select("players"), "players", "left_semi")
    return reduce(DataFrame.unionAll, levels)


def winning_player_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of two to five players with at least ten wins side by side, with all games they played together."""
    use_utc(spark)
    return frequent_groups(raw.read_box_scores(spark, source_dir))


# ---------------------------------------------------------------- results stated in SQL

WINNING_PLAYER_GROUPS_SQL = (
    f"WITH RECURSIVE p AS (SELECT gameId, home, personId, win FROM ({sql_text.PLAYED})), "
    "g AS (SELECT gameId, home, [personId] AS players, personId AS highest, win FROM p UNION ALL "
    "SELECT g.gameId, g.home, list_append(g.players, p.personId), p.personId, g.win AND p.win FROM g "
    "JOIN p ON p.gameId = g.gameId AND p.home = g.home AND p.personId > g.highest "
    f"WHERE len(g.players) < {LARGEST_GROUP}) "
    "SELECT players, CAST(len(players) AS INTEGER) AS group_size, count(*) AS games, "
    f"count(*) FILTER (win) AS wins FROM g WHERE len(players) > 1 GROUP BY players HAVING wins >= {MIN_WINS}"
)
