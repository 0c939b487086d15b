"""Reducing a delivery feed to its current rows.

A feed re-delivers a subject (a game, or a player's line in a game) when it is
corrected; the delivery with the greatest ``loaded_at`` is the current one, and
deliveries equal in key and ``loaded_at`` are identical copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "loaded_at") -> DataFrame:
    """Keep, per ``keys``, one row with the greatest ``order_col``.

    Planned as a hash exchange on the key followed by a sorted window with
    ``row_number() = 1``.  Spark inserts a partial group limit before the
    exchange, so each map task forwards at most one row per key: even a key
    delivered millions of times (a third of the feed) reaches its reducer as
    one row per task, never as one hot group.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (
        df.withColumn("_delivery_rank", F.row_number().over(w))
        .where(F.col("_delivery_rank") == 1)
        .drop("_delivery_rank")
    )
