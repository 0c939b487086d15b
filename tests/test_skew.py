"""Hot keys: a delivery copied thousands of times changes nothing and is cut map-side."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtside.plans import player_reports
from courtside.sources import raw


def test_copies_of_one_delivery_do_not_change_reports(spark, odd_dir):
    box = raw.read_box_scores(spark, odd_dir)
    # made up for the test: one real delivery repeated 5,000 times
    hot = box.where(F.col("personId") != 0).limit(1)
    copies = hot.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(5000)))).select(*box.columns)
    skewed = box.unionByName(copies)
    base = sorted(map(repr, player_reports.career_totals(player_reports.current_player_lines(box)).collect()))
    same = sorted(map(repr, player_reports.career_totals(player_reports.current_player_lines(skewed)).collect()))
    assert base == same


def test_dedupe_limits_copies_before_the_exchange(spark, odd_dir):
    lines = player_reports.current_player_lines(raw.read_box_scores(spark, odd_dir))
    plan = lines._jdf.queryExecution().executedPlan().toString().split("\n")
    exchange = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning(gameId" in line)
    partial = next(i for i, line in enumerate(plan) if "WindowGroupLimit" in line and "Partial" in line)
    # the printed tree lists children below parents: the limit runs before the shuffle
    assert partial > exchange
