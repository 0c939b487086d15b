"""Positions within groups equal row_number() even when a group spans many partitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside.operators.sequence import positions


def test_positions_match_row_number(spark):
    # made-up rows: three groups (one of them null) with many ties in the order column
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 2, F.lit(None)).otherwise(F.col("id") % 3).alias("g"),
        (F.rand(7) * 50).cast("int").alias("o"),
        F.col("id"),
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = positions(df, ["g"], ["o", "id"])
        want = df.withColumn("_ref", F.row_number().over(Window.partitionBy("g").orderBy("o", "id")))
        joined = got.join(want, [got["id"] == want["id"]])
        assert got.count() == 30000
        assert joined.where(got["_pos"] != want["_ref"]).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_running_totals_match_window_sums(spark):
    from courtside.operators.sequence import running_totals

    # made-up rows: two groups, each spread over many partitions
    df = spark.range(0, 20000).select(
        (F.col("id") % 2).alias("g"), F.col("id").alias("o"), (F.col("id") % 7).alias("v")
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        got = running_totals(df, ["g"], ["o"], ["v"])
        w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        want = df.withColumn("_ref", F.sum("v").over(w))
        joined = got.join(want, ["g", "o"])
        assert got.count() == 20000
        assert joined.where(F.col("_cum_v") != F.col("_ref")).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_sequence_operators_on_random_inputs(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from courtside.operators.sequence import running_totals

    rows = st.lists(
        st.tuples(st.sampled_from([None, 1, 2, 3]), st.integers(0, 20), st.integers(-5, 5)),
        min_size=1,
        max_size=300,
    )

    @settings(max_examples=6, deadline=None)
    @given(rows, st.integers(1, 13))
    def check(data, parts):
        # made-up rows: random groups (null included), many ties in the order column
        df = spark.createDataFrame(
            [(g, o, v, i) for i, (g, o, v) in enumerate(data)], "g int, o int, v int, id long"
        )
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        pos = {r.id: r._pos for r in positions(df, ["g"], ["o", "id"]).collect()}
        cum = {r.id: r._cum_v for r in running_totals(df, ["g"], ["o", "id"], ["v"]).collect()}
        ordered = sorted(enumerate(data), key=lambda t: (t[1][0] is not None, t[1][0] or 0, t[1][1], t[0]))
        seen: dict = {}
        for i, (g, _, v) in ordered:
            n, total = seen.get(g, (0, 0))
            seen[g] = (n + 1, total + v)
            assert pos[i] == n + 1
            assert cum[i] == total + v

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        check()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
