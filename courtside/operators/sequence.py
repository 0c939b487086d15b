"""Exact positions of rows within ordered groups, without one task per group.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends each whole
group to one task.  Here the rows are range-partitioned and sorted on
(g, o) instead, so a large group spreads over consecutive partitions.  Each
row's id (``monotonically_increasing_id``) carries its partition and its
index inside it; a small table of per-(partition, group) first index and
row count gives, by a prefix sum over partitions, how many rows of the group
come before each partition.  Position = index - first index in partition +
rows before the partition + 1.

The sorted rows are checkpointed once, so the range boundaries (which come
from sampling) are fixed for both uses of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import checkpoint_root

_INDEX_BITS = 33


def positions(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str = "_pos"
) -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row in its group, ascending by ``order_cols``.

    Rows equal in every group and order column are numbered in an arbitrary
    but fixed order, as ``row_number`` would.
    """
    checkpoint_root(df.sparkSession)
    keys = [*group_cols, *order_cols]
    ranged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_rid", _INDEX_BITS))
        .withColumn("_idx", F.col("_rid").bitwiseAND((1 << _INDEX_BITS) - 1))
    )
    spans = ranged.groupBy("_part", *group_cols).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    # at most one row per partition a group spans
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    s = spans.select(*[F.col(c).alias(f"_s_{c}") for c in ("_part", *group_cols)], "_first", "_before")
    cond = [ranged["_part"] == s["_s__part"]] + [ranged[c].eqNullSafe(s[f"_s_{c}"]) for c in group_cols]
    return (
        ranged.join(s, cond, "inner")
        .withColumn(name, F.col("_idx") - F.col("_first") + F.col("_before") + 1)
        .drop("_rid", "_part", "_idx", "_first", "_before", *[f"_s_{c}" for c in ("_part", *group_cols)])
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    prefix: str = "_cum_",
) -> DataFrame:
    """``df`` with ``<prefix><value>``: each value summed over its group up to and including the row.

    Rows are range-partitioned and sorted on (group, order) as in
    ``positions``; sums run inside each (partition, group) slice, whose size
    is bounded by a partition, and each slice adds the totals of the same
    group's earlier partitions.
    """
    checkpoint_root(df.sparkSession)
    keys = [*group_cols, *order_cols]
    ranged = (
        df.repartitionByRange(*keys)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_part", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select("*", *[F.sum(v).over(inside).alias(f"_loc_{v}") for v in value_cols])
    slices = ranged.groupBy("_part", *group_cols).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        "_part", *group_cols,
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    s = slices.select(
        *[F.col(c).alias(f"_s_{c}") for c in ("_part", *group_cols)], *[f"_off_{v}" for v in value_cols]
    )
    cond = [local["_part"] == s["_s__part"]] + [local[c].eqNullSafe(s[f"_s_{c}"]) for c in group_cols]
    out = local.join(s, cond, "inner")
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_loc_{v}") + F.col(f"_off_{v}"))
    return out.drop(
        "_part",
        *[f"_s_{c}" for c in ("_part", *group_cols)],
        *[f"_loc_{v}" for v in value_cols],
        *[f"_off_{v}" for v in value_cols],
    )
