"""Loading and merging raw deliveries.

* ingest: read a feed with its declared schema, write usable rows partitioned
  for later pruning and quarantine the rest with a reason.
* upsert: merge deliveries into a current table, latest delivery per key.
* incremental refresh: keep the team-season table current, recomputing only
  the season ids that new or corrected games touch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.expressions import (
    TIPOFF_PATTERN,
    game_block,
    start_year_of_game,
    try_local_datetime,
)
from courtside.operators.box_scores import TEAM_TOTALS_ID
from courtside.operators.deliveries import latest_per_key
from courtside.operators.merge import merge_latest, path_exists, read_current, stored_bytes
from courtside.plans import sql_text, team_seasons
from courtside.plans.player_seasons import player_season_sql, player_season_stats_from_tables
from courtside.plans.team_seasons import build_team_season_stats
from courtside.session import checkpoint_root, processed_root, scratch_path, use_utc
from courtside.sources import catalog, raw
from courtside.sources.sink import write_parquet

REFRESH_LAG = dt.timedelta(days=30)
BUCKET_BYTES = 32 << 20  # a task sorts a bucket's rows, which take over ten times the room of the file
LEAST_BUCKETS = 16
MOST_BUCKETS = 1 << 16  # Spark refuses tables with more than 100,000
GAME_ID_OF = {raw.GAMES: "game_id", raw.BOX_SCORES: "gameId"}
PARTITION = "_key_block"


def accepted_table(table: str) -> str:
    """Catalog name of a feed's ingested rows."""
    return f"{table}_accepted"


def bucket_count(spark: SparkSession, source_dir: str) -> int:
    """How many buckets, by game id, to write the ingested tables in.

    About one per BUCKET_BYTES of the larger feed, so that write tasks stay
    the same size as the feeds grow.  Both feeds get the same count, so joins
    and per-game aggregations between them need no shuffle; powers of two
    keep it steady between deliveries.
    """
    largest = max(stored_bytes(spark, raw.table_path(source_dir, table)) for table in GAME_ID_OF)
    return min(max(LEAST_BUCKETS, 1 << (largest // BUCKET_BYTES).bit_length()), MOST_BUCKETS)


# ---------------------------------------------------------------- ingest


def _split(df: DataFrame, reason) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("_reason", reason)
    accepted = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantined = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return accepted, quarantined


def game_rejection_reason():
    return (
        F.when(F.col("game_date").isNull(), "game_date missing")
        .when(try_local_datetime("game_date").isNull(), "game_date malformed")
        .when(F.col("season_type").isNull(), "season_type missing")
    )


def box_score_rejection_reason():
    return (
        F.when(F.col("gameDate").isNull(), "gameDate missing")
        .when(~F.col("gameDate").rlike(TIPOFF_PATTERN), "gameDate malformed")
        .when(F.try_to_timestamp(F.col("gameDate")).isNull(), "gameDate malformed")
        .when(F.col("gameType").isNull(), "gameType missing")
    )


def ingest_feed(
    spark: SparkSession,
    source_dir: str,
    table: str,
    output_dir: str,
    buckets: int | None = None,
) -> tuple[str, str]:
    """Validate one feed; write accepted and quarantined rows; return both paths.

    Accepted rows become the catalog table ``<table>_accepted``: game rows
    partitioned by season_id and box scores by the season encoded in the
    game id (``game_season``), so season jobs prune partitions, and both
    bucketed and sorted by game id, so the season jobs join and aggregate
    per game without shuffling either feed.  Both outputs are overwritten,
    so a rerun over the same input leaves the same tables.  ``buckets`` is
    taken from the size of the feeds unless given.
    """
    use_utc(spark)
    buckets = buckets or bucket_count(spark, source_dir)
    df = raw.read_declared(spark, source_dir, table)
    if table == raw.GAMES:
        accepted, quarantined = _split(df, game_rejection_reason())
        part = "season_id"
    else:
        accepted, quarantined = _split(df, box_score_rejection_reason())
        accepted = accepted.withColumn("game_season", start_year_of_game("gameId"))
        part = "game_season"
    key = GAME_ID_OF[table]
    accepted_path = f"{output_dir}/{table}"
    quarantine_path = f"{output_dir}/quarantine/{table}"
    name = accepted_table(table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (
        # one task per bucket, so each bucket is one file per partition
        accepted.repartition(buckets, key)
        .write.mode("overwrite")
        .partitionBy(part)
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", accepted_path)
        .saveAsTable(name)
    )
    write_parquet(quarantined, quarantine_path)
    return accepted_path, quarantine_path


def _outcomes(spark: SparkSession, accepted: str, quarantined: str, cols: list[str]) -> DataFrame:
    """The written accepted and quarantined rows, flagged, with only ``cols``."""
    return (
        spark.read.parquet(accepted).select(*cols, F.lit(True).alias("_ok"))
        .unionByName(spark.read.parquet(quarantined).select(*cols, F.lit(False).alias("_ok")))
    )


def ingest_games(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Accepted and quarantined row counts and accepted games."""
    out = output_dir or f"{processed_root(spark)}/ingested"
    accepted, quarantined = ingest_feed(spark, source_dir, raw.GAMES, out, buckets)
    rows = _outcomes(spark, accepted, quarantined, ["game_id"])
    ok = F.col("_ok")
    return rows.agg(
        F.sum(ok.cast("long")).alias("accepted_rows"),
        F.sum((~ok).cast("long")).alias("quarantined_rows"),
        F.count_distinct(F.when(ok, F.col("game_id"))).alias("accepted_games"),
    )


def ingest_box_scores(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Accepted and quarantined row counts, accepted games and players."""
    out = output_dir or f"{processed_root(spark)}/ingested"
    accepted, quarantined = ingest_feed(spark, source_dir, raw.BOX_SCORES, out, buckets)
    rows = _outcomes(spark, accepted, quarantined, ["gameId", "personId"])
    ok = F.col("_ok")
    return rows.agg(
        F.sum(ok.cast("long")).alias("accepted_rows"),
        F.sum((~ok).cast("long")).alias("quarantined_rows"),
        F.count_distinct(F.when(ok, F.col("gameId"))).alias("accepted_games"),
        F.count_distinct(
            F.when(ok & (F.col("personId") != TEAM_TOTALS_ID), F.col("personId"))
        ).alias("accepted_players"),
    )


def validated_player_season_stats(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """The player-season table over validated deliveries.

    Both feeds are ingested (rows with unusable dates or types quarantined)
    into tables bucketed by game id, and the table is built from those: the
    join to the game scope and the first phase of the distinct-games count
    run inside the buckets, so box-score rows are not shuffled.
    """
    out = work_dir or scratch_path(spark, "validated")
    ingest_feed(spark, source_dir, raw.GAMES, out, buckets)
    ingest_feed(spark, source_dir, raw.BOX_SCORES, out, buckets)
    return player_season_stats_from_tables(
        spark,
        accepted_table(raw.BOX_SCORES),
        accepted_table(raw.GAMES),
        f"{out}/player_season_stats",
    )


# ---------------------------------------------------------------- upsert


def upsert(
    spark: SparkSession,
    deliveries: DataFrame,
    target_path: str,
    keys: Sequence[str],
    key_game_col: str,
) -> DataFrame:
    """Merge deliveries into the current table at ``target_path`` and return the table.

    The table is partitioned by blocks of consecutive game ids, so a batch
    rewrites only the blocks its games fall in.  A merge is idempotent: after
    a stop, or with more deliveries than last time, the same call is repeated.
    """
    merge_latest(spark, deliveries, target_path, keys, PARTITION, game_block(key_game_col))
    return read_current(spark, target_path, deliveries.schema)


def upsert_games(spark: SparkSession, source_dir: str, target_path: str | None = None) -> DataFrame:
    """Merge the game feed's deliveries into a current game table (one row per game_id)."""
    use_utc(spark)
    games = raw.read_declared(spark, source_dir, raw.GAMES)
    target = target_path or scratch_path(spark, "current_games")
    return upsert(spark, games, target, raw.GAME_KEY, "game_id")


def upsert_box_scores(
    spark: SparkSession, source_dir: str, target_path: str | None = None
) -> DataFrame:
    """Merge box-score deliveries into a current table keyed (gameId, personId, home)."""
    use_utc(spark)
    box = raw.read_declared(spark, source_dir, raw.BOX_SCORES)
    target = target_path or scratch_path(spark, "current_box_scores")
    return upsert(spark, box, target, raw.BOX_SCORE_KEY, "gameId")


# ---------------------------------------------------------------- incremental refresh


def latest_version(spark: SparkSession, folder: str) -> int:
    """The number of the last completely written version under ``folder``, 0 if there is none."""
    version = 0
    while path_exists(spark, f"{folder}/v{version + 1:06d}/_SUCCESS"):
        version += 1
    return version


def refresh_seasons(spark: SparkSession, games: DataFrame, work_dir: str, table_name: str) -> DataFrame:
    """Fold the deliveries in ``games`` that are new into the team-season table of ``work_dir``.

    New are those later than the current version of their game.  Only the
    season ids they are listed under, or whose games they correct, are
    recomputed; all other rows are taken from the last version of the table.
    The new version is written and registered before the current games are
    merged, so a run that stops part way is made good by the next.
    """
    current_path, folder = f"{work_dir}/current_games", f"{work_dir}/team_season_stats"
    current = read_current(spark, current_path, games.schema)
    applied = current.select("game_id", F.col("loaded_at").alias("_applied"))
    changed = (
        latest_per_key(games, raw.GAME_KEY, "loaded_at")
        .join(applied, "game_id", "left")
        .where(F.col("_applied").isNull() | (F.col("loaded_at") > F.col("_applied")))
        .select(*games.columns)
        .checkpoint(eager=True)
    )
    version = latest_version(spark, folder)
    last_path, new_path = f"{folder}/v{version:06d}", f"{folder}/v{version + 1:06d}"
    if version and changed.isEmpty():
        return spark.read.parquet(last_path)
    previous = current.join(changed.select("game_id"), "game_id", "left_semi")
    # a league has a few dozen season ids, so the touched set is small
    touched = F.broadcast(
        changed.select("season_id").union(previous.select("season_id")).distinct().checkpoint(eager=True)
    )
    upcoming = latest_per_key(current.unionByName(changed), raw.GAME_KEY, "loaded_at")
    table = build_team_season_stats(upcoming.join(touched, "season_id", "left_semi"))
    if version:
        table = spark.read.parquet(last_path).join(touched, "season_id", "left_anti").unionByName(table)
    # one file at least, so that a table without rows keeps its columns
    write_parquet(table.coalesce(1) if changed.isEmpty() else table, new_path)
    catalog.register_location(spark, new_path, table_name)
    upsert(spark, changed, current_path, raw.GAME_KEY, "game_id")
    return spark.read.parquet(new_path)


def incremental_refresh(
    spark: SparkSession,
    games: DataFrame,
    work_dir: str,
    cutoff: dt.datetime | None = None,
    table_name: str = "team_season_stats_incremental",
) -> DataFrame:
    """Bring the team-season table up to ``cutoff``, then fold in later deliveries.

    By default the cutoff lies REFRESH_LAG before the last delivery.  The
    table and the games it was built from stay in ``work_dir``, so a later
    call recomputes only what new deliveries touch.
    """
    checkpoint_root(spark)
    if cutoff is None:
        latest = games.agg(F.max("loaded_at")).first()[0]
        cutoff = latest - REFRESH_LAG if latest else dt.datetime.max
    before = games.where(F.col("loaded_at") <= F.lit(cutoff))
    if not before.isEmpty():
        refresh_seasons(spark, before, work_dir, table_name)
    return refresh_seasons(spark, games, work_dir, table_name)


def incremental_season_refresh(
    spark: SparkSession,
    source_dir: str,
    cutoff: dt.datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    use_utc(spark)
    games = raw.read_declared(spark, source_dir, raw.GAMES)
    return incremental_refresh(spark, games, work_dir or scratch_path(spark, "incremental"), cutoff)


# ---------------------------------------------------------------- results stated in SQL

_GAME_OK = (
    "game_date IS NOT NULL AND regexp_full_match(game_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "AND try_strptime(game_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND season_type IS NOT NULL"
)
_BOX_OK = f"gameDate IS NOT NULL AND {sql_text.tipoff_parses('gameDate')} AND gameType IS NOT NULL"

INGEST_GAMES_SQL = (
    f"SELECT count(*) FILTER (WHERE {_GAME_OK}) AS accepted_rows, "
    f"count(*) FILTER (WHERE NOT ({_GAME_OK})) AS quarantined_rows, "
    f"count(DISTINCT game_id) FILTER (WHERE {_GAME_OK}) AS accepted_games FROM games_detail"
)

INGEST_BOX_SCORES_SQL = (
    f"SELECT count(*) FILTER (WHERE {_BOX_OK}) AS accepted_rows, "
    f"count(*) FILTER (WHERE NOT ({_BOX_OK})) AS quarantined_rows, "
    f"count(DISTINCT gameId) FILTER (WHERE {_BOX_OK}) AS accepted_games, "
    f"count(DISTINCT personId) FILTER (WHERE {_BOX_OK} AND personId <> 0) AS accepted_players "
    "FROM player_statistics"
)

UPSERT_GAMES_SQL = sql_text.CURRENT_GAMES
UPSERT_BOX_SCORES_SQL = sql_text.CURRENT_BOX_SCORES

INCREMENTAL_SEASON_REFRESH_SQL = team_seasons.TEAM_SEASON_STATS_SQL.replace(
    "games_detail", f"({sql_text.CURRENT_GAMES})"
).replace(f"FROM (({sql_text.CURRENT_GAMES}))", f"FROM ({sql_text.CURRENT_GAMES})")

VALIDATED_PLAYER_SEASON_STATS_SQL = player_season_sql(
    f"SELECT * FROM player_statistics WHERE {_BOX_OK}", f"SELECT * FROM games_detail WHERE {_GAME_OK}"
)
