"""Streaming jobs over landing folders of delivery files.

Each job reads new Parquet files of a feed as a stream with the declared
schema and keeps its progress in a checkpoint folder, so a restart resumes
where it stopped.  Per micro-batch work goes through ``foreachBatch`` into
tables whose writes are idempotent per batch: merges by key (latest delivery
wins) or partitions overwritten by batch id.  Replaying a batch after a
failure therefore changes nothing, and no row is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.expressions import (
    game_block,
    game_type_digit,
    start_year_of_game,
    try_instant,
)
from courtside.operators.box_scores import TEAM_TOTALS_ID
from courtside.operators.merge import complete_folders, merge_latest, read_current
from courtside.plans import sql_text
from courtside.plans.ingest import PARTITION, upsert
from courtside.session import checkpoint_root, scratch_path, use_utc
from courtside.sources import catalog, raw
from courtside.sources.sink import write_parquet
from courtside.streaming.files import BYTES_PER_TRIGGER, delivery_stream, run_until_drained

LATE_HOURS = 72
LEADERS = 10
LEADER_PARTIALS = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("personId", T.LongType()),
        T.StructField("points", T.LongType()),
        T.StructField("games", T.LongType()),
    ]
)
VOLUME_PARTIALS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _run_dirs(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or scratch_path(spark, name)
    return f"{base}/table", f"{base}/_checkpoint"


# ---------------------------------------------------------------- current tables


def stream_current_table(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    work_dir: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Keep a current table (latest delivery per key) from a stream of deliveries."""
    use_utc(spark)
    checkpoint_root(spark)
    keys = raw.GAME_KEY if table == raw.GAMES else raw.BOX_SCORE_KEY
    key_col = "game_id" if table == raw.GAMES else "gameId"
    target, checkpoint = _run_dirs(spark, f"{table}_stream", work_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, batch, target, keys, key_col)

    run_until_drained(delivery_stream(spark, landing_dir, table, bytes_per_trigger), merge, checkpoint)
    return read_current(spark, target, raw.DECLARED[table])


def box_score_stream_ingest(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Keep the current box-score table from a stream of delivery files."""
    return stream_current_table(spark, source_dir, raw.BOX_SCORES, work_dir, bytes_per_trigger)


def games_stream_ingest(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Keep the current game table from a stream of delivery files."""
    return stream_current_table(spark, source_dir, raw.GAMES, work_dir, bytes_per_trigger)


# ---------------------------------------------------------------- live standings


def _block_partials(current: DataFrame, partials: DataFrame, partials_path: str) -> None:
    """Rewrite the partial aggregates of the game blocks in ``current``.

    ``partials`` is computed from ``current``, all current rows of these
    blocks.  Each block also gets a marker row with null keys, so a block
    whose rows all stopped counting is still rewritten (emptied) rather than
    left with stale partials.
    """
    markers = current.select(PARTITION).distinct().select(
        PARTITION, *[F.lit(None).cast(t).alias(c) for c, t in partials.dtypes if c != PARTITION]
    )
    (
        partials.unionByName(markers)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(partials_path)
    )


def standings_rows(current_games: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Games, wins and losses per (season_id, team) over finished current games."""
    done = current_games.where(F.col("wl_home").isNotNull() & F.col("wl_away").isNotNull())
    sides = done.select(
        *group,
        "season_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.col(f"team_abbreviation_{s}").alias("team"), F.col(f"wl_{s}").alias("wl")
                    )
                    for s in ("home", "away")
                ]
            )
        ),
    )
    return sides.groupBy(*group, "season_id", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.when(F.col("wl") == "W", 1).otherwise(0)).cast("long").alias("wins"),
        F.sum(F.when(F.col("wl") == "L", 1).otherwise(0)).cast("long").alias("losses"),
    )


def live_team_standings(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
    table_name: str = "live_team_standings",
) -> DataFrame:
    """Win-loss standings kept current as game deliveries stream in.

    Each micro-batch merges into the current game table, recomputes partial
    standings of the game blocks it touches (a corrected game that moved to
    another season id leaves its old one there), and republishes the
    standings, summed over blocks, as a new version of the catalog table.
    """
    use_utc(spark)
    checkpoint_root(spark)
    base = work_dir or scratch_path(spark, "live_standings")
    games_path, partials_path = f"{base}/current_games", f"{base}/partials"
    checkpoint = f"{base}/_checkpoint"
    schema = standings_rows(spark.createDataFrame([], raw.DECLARED[raw.GAMES])).schema

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        current = merge_latest(s, batch, games_path, raw.GAME_KEY, PARTITION, game_block("game_id"))
        _block_partials(current, standings_rows(current, group=(PARTITION,)), partials_path)
        out = f"{base}/standings/v{batch_id:08d}"
        write_parquet(_sum_standings(read_current(s, partials_path, schema)), out)
        catalog.register_location(s, out, table_name)

    run_until_drained(delivery_stream(spark, source_dir, raw.GAMES, bytes_per_trigger), apply, checkpoint)
    return _sum_standings(read_current(spark, partials_path, schema))


def _sum_standings(partials: DataFrame) -> DataFrame:
    return (
        partials.where(F.col("team").isNotNull())
        .groupBy("season_id", "team")
        .agg(
            F.sum("games").cast("long").alias("games"),
            F.sum("wins").cast("long").alias("wins"),
            F.sum("losses").cast("long").alias("losses"),
        )
    )


# ---------------------------------------------------------------- monitors


def _delay_hours() -> Column:
    tip = try_instant("gameDate")
    return (F.unix_micros(F.col("loaded_at")) - F.unix_micros(tip)) / F.lit(3_600_000_000.0)


def late_arrival_monitor(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Rows per UTC arrival day, how many arrived over 72 hours after tip-off, and the worst delay.

    A stateful streaming aggregation keeps one row per arrival day in the
    state store; each micro-batch's updated days are merged into the result
    table by day.  A second query appends late rows to a side table through
    the exactly-once file sink.
    """
    use_utc(spark)
    checkpoint_root(spark)
    base = work_dir or scratch_path(spark, "late_arrivals")
    result, late_path = f"{base}/by_day", f"{base}/late_rows"
    rows = delivery_stream(spark, source_dir, raw.BOX_SCORES, bytes_per_trigger).withColumn("_delay", _delay_hours())
    daily = rows.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(F.col("_delay") > LATE_HOURS, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max("_delay").alias("max_delay_hours"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        versioned = batch.withColumn("_version", F.lit(batch_id).cast("long"))
        merge_latest(
            batch.sparkSession, versioned, result, ["load_date"], "_month",
            F.date_trunc("month", F.col("load_date")).cast("date"), order_col="_version",
        )

    agg_query = (
        daily.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{base}/_checkpoint_days")
        .trigger(availableNow=True)
        .start()
    )
    late_query = (
        rows.where(F.col("_delay") > LATE_HOURS)
        .drop("_delay")
        .writeStream.format("parquet")
        .option("path", late_path)
        .option("checkpointLocation", f"{base}/_checkpoint_late")
        .trigger(availableNow=True)
        .start()
    )
    for q in (agg_query, late_query):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return read_current(spark, result, daily.schema)


def load_volume_windows(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Rows, distinct games and distinct players per one-hour window of load time.

    Exact distinct counts must merge across micro-batches, so each batch
    stores its distinct (window, game) and (window, person) pairs and its row
    count per window, in a partition named by the batch id (rewritten whole
    on replay).  Pairs are found with a two-phase hash aggregate, so repeats
    collapse map-side; the result counts distinct ids per (window, kind), one
    distinct aggregate, and spreads the kinds into columns.
    """
    use_utc(spark)
    checkpoint_root(spark)
    partials, checkpoint = _run_dirs(spark, "load_windows", work_dir)
    window = F.window("loaded_at", "1 hour").start.alias("window_start")

    def record(batch: DataFrame, batch_id: int) -> None:
        games = batch.select(window, F.lit("games").alias("kind"), F.col("gameId").alias("id"))
        people = batch.where(F.col("personId") != TEAM_TOTALS_ID).select(
            window, F.lit("players").alias("kind"), F.col("personId").alias("id")
        )
        pairs = games.unionByName(people).distinct().withColumn("rows", F.lit(None).cast("long"))
        counts = batch.groupBy(window).agg(
            F.lit("rows").alias("kind"), F.lit(None).cast("long").alias("id"), F.count(F.lit(1)).alias("rows")
        )
        write_parquet(pairs.unionByName(counts), f"{partials}/batch={batch_id:08d}")

    run_until_drained(delivery_stream(spark, source_dir, raw.BOX_SCORES, bytes_per_trigger), record, checkpoint)
    per_kind = (
        read_current(spark, partials, VOLUME_PARTIALS)
        .groupBy("window_start", "kind")
        .agg(F.count_distinct("id").alias("_ids"), F.sum("rows").alias("_rows"))
    )

    def total(kind: str, col: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(col))), F.lit(0)).cast("long")

    return per_kind.groupBy("window_start").agg(
        total("rows", "_rows").alias("row_count"),
        total("games", "_ids").alias("games"),
        total("players", "_ids").alias("players"),
    )


def live_scoring_leaders(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
    top: int = LEADERS,
) -> DataFrame:
    """Each regular season's top scorers by total points, over current box scores.

    Micro-batches merge into the current box-score table; per game block,
    player totals (points, distinct games) are recomputed for the blocks a
    batch touches only.  A game lies in one block, so season totals are sums
    over blocks, and the leaders are a ranking of those small totals.
    """
    use_utc(spark)
    checkpoint_root(spark)
    base = work_dir or scratch_path(spark, "live_leaders")
    box_path, partials_path, checkpoint = f"{base}/current", f"{base}/partials", f"{base}/_checkpoint"

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        current = merge_latest(s, batch, box_path, raw.BOX_SCORE_KEY, PARTITION, game_block("gameId"))
        rows = current.where(
            (game_type_digit("gameId") == 2)
            & (F.col("personId") != TEAM_TOTALS_ID)
            & F.col("points").isNotNull()
        )
        partials = rows.groupBy(PARTITION, start_year_of_game("gameId").alias("season"), "personId").agg(
            F.sum("points").alias("points"), F.count_distinct("gameId").alias("games")
        )
        _block_partials(current, partials, partials_path)

    run_until_drained(delivery_stream(spark, source_dir, raw.BOX_SCORES, bytes_per_trigger), apply, checkpoint)
    totals = (
        read_current(spark, partials_path, LEADER_PARTIALS)
        .where(F.col("personId").isNotNull())
        .groupBy("season", "personId")
        .agg(F.sum("points").cast("long").alias("points"), F.sum("games").cast("long").alias("games"))
    )
    w = Window.partitionBy("season").orderBy(F.col("points").desc())
    return (
        totals.withColumn("leader_rank", F.rank().over(w).cast("int"))
        .where(F.col("leader_rank") <= top)
        .select(F.col("season").cast("int").alias("season"), "personId", "points", "games", "leader_rank")
    )


# ---------------------------------------------------------------- matching both feeds

OTHER_FEED = {raw.GAMES: raw.BOX_SCORES, raw.BOX_SCORES: raw.GAMES}
ALONE = {raw.GAMES: "no box scores", raw.BOX_SCORES: "no game result"}
ARRIVALS = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("_order", T.LongType()),
    ]
)


def match_arrivals(
    arrivals: DataFrame, read_until: dict[str, dt.datetime] | None = None, group: tuple[str, ...] = ()
) -> DataFrame:
    """Games that arrived in both feeds at most 72 hours apart, and one row per feed of all others.

    ``arrivals(game_id, feed, arrival)`` has the first arrival of each game in
    each feed.  With ``read_until``, the time up to which each feed was read,
    a game whose other half may still come in time gives no row yet.
    """
    first = {feed: F.min(F.when(F.col("feed") == feed, F.col("arrival"))) for feed in OTHER_FEED}
    games = arrivals.groupBy(*group, "game_id").agg(
        first[raw.GAMES].alias("game_arrival"), first[raw.BOX_SCORES].alias("box_arrival")
    )
    arrived = {raw.GAMES: F.col("game_arrival"), raw.BOX_SCORES: F.col("box_arrival")}
    apart = F.abs(F.unix_micros("game_arrival") - F.unix_micros("box_arrival")) / F.lit(3_600_000_000.0)
    never = F.lit(None).cast("timestamp")

    def row(status: str, game: Column, box: Column, hours: Column) -> Column:
        return F.struct(
            F.lit(status).alias("status"), game.alias("game_arrival"), box.alias("box_arrival"), hours.alias("wait_hours")
        )

    def alone(feed: str) -> Column:
        seen, other = arrived[feed], OTHER_FEED[feed]
        certain = F.lit(True)
        if read_until is not None:
            passed = F.lit(read_until.get(other)).cast("timestamp") > seen + F.expr(f"interval {LATE_HOURS} hours")
            certain = arrived[other].isNotNull() | F.coalesce(passed, F.lit(False))
        times = (seen, never) if feed == raw.GAMES else (never, seen)
        return F.when(seen.isNotNull() & certain, row(ALONE[feed], *times, F.lit(None).cast("double")))

    matched = row("matched", F.col("game_arrival"), F.col("box_arrival"), apart)
    rows = F.when(apart <= LATE_HOURS, F.array(matched)).otherwise(F.array_compact(F.array(*[alone(f) for f in OTHER_FEED])))
    return games.select(*group, "game_id", F.inline(rows))


def feed_arrival_matches(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Match each game's result with its box scores as they arrive, and report those left alone for 72 hours.

    Both feeds form one stream, whose micro-batches merge into a table of
    first arrivals.  While it runs, ``<work_dir>/settled`` holds the games
    that are matched or left alone for good: a batch recomputes the blocks of
    games that it brings something for, and those with a game whose wait ended
    as the other feed moved on.  The result counts both feeds as ended, so
    it also has the games that still waited.  First arrivals don't depend on
    how deliveries are spread over files and batches, nor does the result.
    """
    use_utc(spark)
    checkpoint_root(spark)
    base = work_dir or scratch_path(spark, "arrivals")
    arrivals_path, settled_path, clocks = f"{base}/arrivals", f"{base}/settled", f"{base}/read_until"

    def feed(table: str, key: str) -> DataFrame:
        rows = delivery_stream(spark, source_dir, table, bytes_per_trigger)
        return rows.select(F.col(key).alias("game_id"), F.lit(table).alias("feed"), F.col("loaded_at").alias("arrival"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        earlier = [c for c in complete_folders(s, clocks) if int(c.rsplit("/", 1)[1]) < batch_id]
        before = {r.feed: r.arrival for r in s.read.parquet(earlier[-1]).collect()} if earlier else {}
        newest = {r.feed: r.arrival for r in batch.groupBy("feed").agg(F.max("arrival").alias("arrival")).collect()}
        now = before | {f: max(t, before.get(f, t)) for f, t in newest.items()}
        write_parquet(s.createDataFrame(list(now.items()), "feed string, arrival timestamp"), f"{clocks}/{batch_id:08d}")
        # the merge keeps the row with the greatest order, here the earliest arrival
        first = batch.groupBy("game_id", "feed").agg(F.min("arrival").alias("arrival"))
        first = first.withColumn("_order", -F.unix_micros("arrival"))
        touched = merge_latest(
            s, first, arrivals_path, ("game_id", "feed"), PARTITION, game_block("game_id"), order_col="_order"
        ).select(PARTITION)
        arrivals = s.read.parquet(arrivals_path)
        wait = F.expr(f"interval {LATE_HOURS} hours")
        for f, other in OTHER_FEED.items():
            if now.get(other) != before.get(other):
                ended = (F.col("feed") == f) & (F.col("arrival") < F.lit(now[other]) - wait)
                if other in before:
                    ended &= F.col("arrival") >= F.lit(before[other]) - wait
                touched = touched.union(arrivals.where(ended).select(PARTITION))
        current = arrivals.join(touched.distinct(), PARTITION, "left_semi")
        _block_partials(current, match_arrivals(current, now, (PARTITION,)), settled_path)

    both = feed(raw.GAMES, "game_id").unionByName(feed(raw.BOX_SCORES, "gameId"))
    run_until_drained(both, apply, f"{base}/_checkpoint")
    return match_arrivals(read_current(spark, arrivals_path, ARRIVALS))


# ---------------------------------------------------------------- results stated in SQL

BOX_SCORE_STREAM_INGEST_SQL = sql_text.CURRENT_BOX_SCORES
GAMES_STREAM_INGEST_SQL = sql_text.CURRENT_GAMES

LIVE_TEAM_STANDINGS_SQL = (
    "WITH g AS (SELECT * FROM (" + sql_text.CURRENT_GAMES + ") WHERE wl_home IS NOT NULL AND wl_away IS NOT NULL), "
    "s AS (SELECT season_id, team_abbreviation_home AS team, wl_home AS wl FROM g UNION ALL "
    "SELECT season_id, team_abbreviation_away, wl_away FROM g) "
    "SELECT season_id, team, count(*) AS games, CAST(sum(CASE WHEN wl = 'W' THEN 1 ELSE 0 END) AS BIGINT) AS wins, "
    "CAST(sum(CASE WHEN wl = 'L' THEN 1 ELSE 0 END) AS BIGINT) AS losses FROM s GROUP BY season_id, team"
)

LATE_ARRIVAL_MONITOR_SQL = (
    "WITH r AS (SELECT CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS load_date, CASE WHEN "
    + sql_text.tipoff_parses("gameDate")
    + " THEN (epoch_us(loaded_at) - epoch_us("
    + sql_text.utc_of_tipoff("gameDate")
    + ")) / 3600000000.0 END AS h FROM player_statistics) "
    f"SELECT load_date, count(*) AS row_count, CAST(sum(CASE WHEN h > {LATE_HOURS} THEN 1 ELSE 0 END) AS BIGINT) "
    "AS late_rows, max(h) AS max_delay_hours FROM r GROUP BY load_date"
)

LOAD_VOLUME_WINDOWS_SQL = (
    "SELECT to_timestamp((epoch_us(loaded_at) // 3600000000) * 3600) AS window_start, count(*) AS row_count, "
    "count(DISTINCT gameId) AS games, count(DISTINCT CASE WHEN personId <> 0 THEN personId END) AS players "
    "FROM player_statistics GROUP BY ALL"
)

LIVE_SCORING_LEADERS_SQL = (
    "WITH t AS (SELECT " + sql_text.game_season("gameId") + " AS season, personId, "
    "CAST(sum(points) AS BIGINT) AS points, count(DISTINCT gameId) AS games FROM ("
    + sql_text.CURRENT_BOX_SCORES
    + ") WHERE gameId // 10000000000000 = 2 AND personId <> 0 AND points IS NOT NULL GROUP BY ALL) "
    "SELECT season, personId, points, games, leader_rank FROM (SELECT *, "
    "CAST(rank() OVER (PARTITION BY season ORDER BY points DESC) AS INTEGER) AS leader_rank FROM t) "
    f"WHERE leader_rank <= {LEADERS}"
)

FEED_ARRIVAL_MATCHES_SQL = (
    "WITH a AS (SELECT game_id, g, b, epoch_us(g) - epoch_us(b) AS apart FROM "
    "(SELECT game_id, min(loaded_at) AS g FROM games_detail GROUP BY game_id) FULL JOIN "
    "(SELECT gameId AS game_id, min(loaded_at) AS b FROM player_statistics GROUP BY gameId) USING (game_id)), "
    f"m AS (SELECT *, coalesce(abs(apart) <= {LATE_HOURS} * 3600000000, false) AS near FROM a) "
    "SELECT game_id, 'matched' AS status, g AS game_arrival, b AS box_arrival, abs(apart) / 3600000000.0 AS wait_hours "
    "FROM m WHERE near UNION ALL "
    "SELECT game_id, 'no box scores', g, NULL, NULL FROM m WHERE NOT near AND g IS NOT NULL UNION ALL "
    "SELECT game_id, 'no game result', NULL, b, NULL FROM m WHERE NOT near AND b IS NOT NULL"
)
