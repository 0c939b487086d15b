"""The nightly refresh: against full rebuilds, and after runs that stop at each step."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from courtside.functions.expressions import local_datetime
from courtside.plans import ingest
from courtside.sources import raw


@pytest.fixture(scope="module")
def feeds(spark, odd_dir):
    return tuple(raw.read_declared(spark, odd_dir, table) for table in (raw.GAMES, raw.BOX_SCORES))


def changes(df) -> set[tuple]:
    return set(map(tuple, df.collect()))


def test_bad_dates_fail_in_a_thread_without_session(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    made = []
    thread = threading.Thread(target=lambda: made.append(local_datetime(F.col("d"))))
    thread.start()
    thread.join()
    try:
        with pytest.raises(Exception, match="unparseable"):
            spark.createDataFrame([("no date",)], "d string").select(made[0]).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_bucket_count_stays_within_what_spark_takes(spark, monkeypatch):
    monkeypatch.setattr(ingest, "stored_bytes", lambda spark, path: 64 << 40)
    assert ingest.bucket_count(spark, "anywhere") <= 100_000
