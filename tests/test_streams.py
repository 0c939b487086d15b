"""Streaming jobs survive a restart: running over part of the files, then again
over all of them from the same checkpoint, gives the batch answer."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from courtside.plans import ingest, streams
from courtside.sources import raw
from tests.compare import assert_same


def _land(source_dir: str, table: str, landing: str, parts: int, upto: int) -> None:
    """Split a feed into ``parts`` delivery files by load time; land the first ``upto``.

    The split is made up for the test: it replays the feed as a sequence of
    arriving files.
    """
    t = pq.read_table(raw.table_path(source_dir, table)).sort_by("loaded_at")
    n = t.num_rows
    os.makedirs(landing, exist_ok=True)
    for i in range(upto):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(landing, f"{table}-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(t.slice(lo, hi - lo), path)


CASES = [
    (streams.box_score_stream_ingest, streams.BOX_SCORE_STREAM_INGEST_SQL, raw.BOX_SCORES),
    (streams.games_stream_ingest, streams.GAMES_STREAM_INGEST_SQL, raw.GAMES),
    (streams.live_team_standings, streams.LIVE_TEAM_STANDINGS_SQL, raw.GAMES),
    (streams.late_arrival_monitor, streams.LATE_ARRIVAL_MONITOR_SQL, raw.BOX_SCORES),
    (streams.load_volume_windows, streams.LOAD_VOLUME_WINDOWS_SQL, raw.BOX_SCORES),
    (streams.live_scoring_leaders, streams.LIVE_SCORING_LEADERS_SQL, raw.BOX_SCORES),
]


@pytest.mark.parametrize("job,sql,table", CASES, ids=[c[0].__name__ for c in CASES])
def test_restart_gives_batch_result(spark, odd_dir, scratch, job, sql, table):
    base = os.path.join(scratch, f"stream-{job.__name__}")
    landing, work = os.path.join(base, "landing"), os.path.join(base, "work")
    _land(odd_dir, table, landing, parts=4, upto=2)
    job(spark, landing, work_dir=work, bytes_per_trigger=1)
    _land(odd_dir, table, landing, parts=4, upto=4)
    assert_same(job(spark, landing, work_dir=work, bytes_per_trigger=1), sql, odd_dir)


FOLDER_CASES = [
    (streams.late_arrival_monitor, streams.LATE_ARRIVAL_MONITOR_SQL),
    (streams.live_scoring_leaders, streams.LIVE_SCORING_LEADERS_SQL),
    (streams.load_volume_windows, streams.LOAD_VOLUME_WINDOWS_SQL),
]


@pytest.mark.parametrize("job,sql", FOLDER_CASES, ids=[c[0].__name__ for c in FOLDER_CASES])
def test_feeds_stored_as_folders_of_part_files(spark, odd_dir, scratch, job, sql):
    base = os.path.join(scratch, f"folders-{job.__name__}")
    feed = raw.read_declared(spark, odd_dir, raw.BOX_SCORES)
    feed.repartition(3).write.parquet(raw.table_path(f"{base}/landing", raw.BOX_SCORES))
    assert_same(job(spark, f"{base}/landing", work_dir=f"{base}/work"), sql, odd_dir)
    os.makedirs(f"{base}/nothing")
    assert job(spark, f"{base}/nothing", work_dir=f"{base}/idle").count() == 0


@pytest.mark.parametrize("limit,batches", [(1, 3), (1 << 30, 1)])
def test_micro_batches_are_sized_in_bytes(spark, odd_dir, scratch, limit, batches):
    base = os.path.join(scratch, f"batches-{batches}")
    _land(odd_dir, raw.GAMES, f"{base}/landing", parts=3, upto=3)
    streams.games_stream_ingest(spark, f"{base}/landing", f"{base}/work", bytes_per_trigger=limit)
    done = [f for f in os.listdir(f"{base}/work/_checkpoint/commits") if f.isdigit()]
    assert len(done) == batches


def test_upsert_batch_by_batch_is_idempotent(spark, odd_dir, scratch):
    target = os.path.join(scratch, "upsert-batches")
    games = raw.read_declared(spark, odd_dir, raw.GAMES)
    cutoffs = [dt.datetime(2016, 1, 1), dt.datetime(2020, 1, 1)]
    bounds = [dt.datetime(1970, 1, 1), *cutoffs, dt.datetime(9999, 1, 1)]
    for low, high in zip(bounds, bounds[1:]):
        batch = games.where((games.loaded_at > low) & (games.loaded_at <= high))
        ingest.upsert(spark, batch, target, raw.GAME_KEY, "game_id")
    assert_same(ingest.read_current(spark, target, games.schema), ingest.UPSERT_GAMES_SQL, odd_dir)
    # everything again: nothing changes
    assert_same(ingest.upsert(spark, games, target, raw.GAME_KEY, "game_id"), ingest.UPSERT_GAMES_SQL, odd_dir)


def test_late_rows_side_table_matches_counts(spark, odd_dir, scratch):
    base = os.path.join(scratch, "late-side")
    landing, work = os.path.join(base, "landing"), os.path.join(base, "work")
    _land(odd_dir, raw.BOX_SCORES, landing, parts=3, upto=3)
    daily = streams.late_arrival_monitor(spark, landing, work_dir=work)
    late_total = daily.groupBy().sum("late_rows").first()[0]
    side = spark.read.parquet(os.path.join(work, "late_rows"))
    assert side.count() == late_total
    assert set(side.columns) == set(raw.BOX_SCORES_SCHEMA.fieldNames())


def test_feeds_match_in_any_order_and_after_a_restart(spark, odd_dir, scratch):
    landing, work = os.path.join(scratch, "match", "landing"), os.path.join(scratch, "match", "work")
    # all game results land first, then the box scores, in two runs
    _land(odd_dir, raw.GAMES, landing, parts=2, upto=2)
    _land(odd_dir, raw.BOX_SCORES, landing, parts=3, upto=1)
    streams.feed_arrival_matches(spark, landing, work_dir=work, bytes_per_trigger=1)
    settled = spark.read.parquet(f"{work}/settled").where("game_id is not null")
    known = {(r.game_id, r.status) for r in settled.collect()}
    _land(odd_dir, raw.BOX_SCORES, landing, parts=3, upto=3)
    final = streams.feed_arrival_matches(spark, landing, work_dir=work, bytes_per_trigger=1)
    assert_same(final, streams.FEED_ARRIVAL_MATCHES_SQL, odd_dir)
    # what was reported while box scores were missing still holds, games left alone among it
    assert known <= {(r.game_id, r.status) for r in final.collect()}
    assert {status for _, status in known} >= {"matched", "no box scores"}


def test_exactly_72_hours_apart_and_still_waiting(spark):
    start = dt.datetime(2021, 1, 1)
    late = start + dt.timedelta(hours=72)
    rows = [
        (1, raw.GAMES, start), (1, raw.BOX_SCORES, late),
        (2, raw.GAMES, start), (2, raw.BOX_SCORES, late + dt.timedelta(microseconds=1)),
        (3, raw.GAMES, start), (4, raw.BOX_SCORES, late),
    ]  # made-up arrivals
    arrivals = spark.createDataFrame(rows, "game_id long, feed string, arrival timestamp")

    def found(read_until=None):
        return sorted((r.game_id, r.status, r.wait_hours) for r in streams.match_arrivals(arrivals, read_until).collect())

    apart = [(1, "matched", 72.0), (2, "no box scores", None), (2, "no game result", None)]
    assert found() == [*apart, (3, "no box scores", None), (4, "no game result", None)]
    assert found({raw.GAMES: late, raw.BOX_SCORES: late}) == apart
    assert found({raw.BOX_SCORES: late + dt.timedelta(seconds=1)}) == [*apart, (3, "no box scores", None)]
