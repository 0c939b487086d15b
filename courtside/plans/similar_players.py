"""The most similar seasons of other players, by per-36-minute rates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.plans.player_reports import MIN_PER36_MINUTES, current_player_lines, regular_played
from courtside.session import checkpoint_root, use_utc
from courtside.sources import raw

RATES = (
    "points", "reboundsTotal", "assists", "steals", "blocks", "turnovers", "threePointersAttempted", "freeThrowsAttempted",
)
POINTS = "leaf int, personId long, season int, rates array<double>"
FOUND = "personId long, season int, similar_personId long, similar_season int, distance double"


def standard_rates(lines: DataFrame, min_minutes: float = MIN_PER36_MINUTES) -> DataFrame:
    """(personId, season, rates): per-36 rates in standard deviations from the mean of all player seasons."""
    rows = regular_played(lines).where(F.col("numMinutes").isNotNull())
    sums = rows.groupBy("personId", "season").agg(
        F.sum("numMinutes").alias("minutes"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in RATES]
    )
    each = [(36.0 * F.col(c) / F.col("minutes")).alias(c) for c in RATES]
    found = sums.where(F.col("minutes") >= min_minutes).select("personId", "season", *each).checkpoint()
    spread = found.agg(*[f(c) for c in RATES for f in (F.mean, F.stddev_pop)]).first()
    scaled = [(F.col(c) - m) / s if s else F.lit(0.0) for c, m, s in zip(RATES, spread[::2], spread[1::2])]
    return found.select("personId", "season", F.array(*scaled).alias("rates"))


def split_space(sample: np.ndarray, leaf: float, low: np.ndarray, high: np.ndarray, boxes: list) -> tuple | int:
    """Halve the space along its widest side until a part holds ``leaf`` points; ``boxes`` gets the parts' corners."""
    side = int(np.argmax(np.ptp(sample, axis=0))) if len(sample) else 0
    if len(sample) > max(leaf, 1) and np.ptp(sample[:, side]) > 0:
        middle = np.median(sample[:, side])
        middle = middle if middle > sample[:, side].min() else sample[sample[:, side] > middle, side].min()
        inner, outer = high.copy(), low.copy()
        inner[side] = outer[side] = middle
        below = sample[:, side] < middle
        return side, middle, split_space(sample[below], leaf, low, inner, boxes), split_space(sample[~below], leaf, outer, high, boxes)
    boxes.append((low, high))
    return len(boxes) - 1


def route(points: np.ndarray, rows: np.ndarray, reach: np.ndarray, tree: tuple | int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, rows) for every leaf that a row's point may come closer to than its reach."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    side, middle, below, above = tree
    place = points[rows, side]
    yield from route(points, rows[place - reach[rows] < middle], reach, below)
    yield from route(points, rows[place + reach[rows] >= middle], reach, above)


def columns_of(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rates = np.array(table["rates"].to_pylist(), float).reshape(table.num_rows, len(RATES))
    return table["personId"].to_numpy(), table["season"].to_numpy(), rates


def closest(asking: pa.Table, there: pa.Table, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(asking row, found row, distance) of the ``k`` closest points of other people, in blocks."""
    people, _, points = columns_of(asking)
    others, _, place = columns_of(there)
    for first in range(0, len(people) if len(others) else 0, 512):
        rows = slice(first, first + 512)
        square = (points[rows] ** 2).sum(1)[:, None] + (place**2).sum(1) - 2 * points[rows] @ place.T
        square[people[rows, None] == others] = np.inf
        best = np.argpartition(square, min(k, len(others)) - 1, axis=1)[:, :k]
        row, column = np.nonzero(np.isfinite(np.take_along_axis(square, best, 1)))
        found = best[row, column]
        yield row + first, found, np.sqrt(((points[row + first] - place[found]) ** 2).sum(1))


def nearest_others(points: DataFrame, k: int = 5, slack: float = 1.05, leaf_rows: int = 4096, sample_rows: int = 1 << 16) -> DataFrame:
    """The ``k`` nearest points of other people for each of ``points(personId, season, rates)``.

    A bounded sample cuts the space into boxes of about ``leaf_rows`` points.
    Each point first looks in its own box; its k-th distance there says which
    other boxes may hold closer ones, and only those are searched.  Boxes that
    could only improve a distance by less than ``slack`` are passed over, so no
    distance is more than ``slack`` times the exact one.
    """
    total = points.count()
    sample = points.orderBy(F.xxhash64("personId", "season")).limit(sample_rows).select("rates").toArrow()
    sample = np.array(sample["rates"].to_pylist(), float).reshape(-1, len(RATES))
    boxes: list[tuple[np.ndarray, np.ndarray]] = []
    edge = np.full(len(RATES), np.inf)
    tree = split_space(sample, leaf_rows * len(sample) / max(total, 1), -edge, edge, boxes)
    low, high = (np.array(corner) for corner in zip(*boxes))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, rates = columns_of(batch)
            reach = batch["reach"].to_numpy() / slack if "reach" in batch.schema.names else np.zeros(len(rates))
            for leaf, rows in route(rates, np.arange(len(rates)), reach, tree):
                apart = np.maximum(np.maximum(low[leaf] - rates[rows], rates[rows] - high[leaf]), 0)
                rows = rows[np.sqrt((apart**2).sum(1)) <= reach[rows]]
                there = batch.select(["personId", "season", "rates"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), leaf, np.int32)), *there.columns], ["leaf", *there.schema.names])

    def reach_of(leaf: pa.Table) -> pa.Table:
        best = np.full((leaf.num_rows, k), np.inf)
        for row, _, distance in closest(leaf, leaf, k):
            order = np.lexsort((distance, row))
            row, distance = row[order], distance[order]
            best[row, np.arange(len(row)) - np.searchsorted(row, row)] = distance
        return leaf.drop_columns("leaf").append_column("reach", pa.array(best[:, -1]))

    def search(asking: pa.Table, there: pa.Table) -> pa.Table:
        found = [np.concatenate(x) for x in zip(*closest(asking, there, k))] or [np.zeros(0, int)] * 2 + [np.zeros(0)]
        a, b = asking.take(pa.array(found[0])), there.take(pa.array(found[1]))
        return pa.table([a["personId"], a["season"], b["personId"], b["season"], pa.array(found[2])], [f.split()[0] for f in FOUND.split(", ")])

    dealt = points.mapInArrow(deal, POINTS).checkpoint()
    asking = dealt.groupBy("leaf").applyInArrow(reach_of, POINTS.removeprefix("leaf int, ") + ", reach double")
    found = asking.mapInArrow(deal, POINTS).groupBy("leaf").cogroup(dealt.groupBy("leaf")).applyInArrow(search, FOUND)
    order = Window.partitionBy("personId", "season").orderBy("distance", "similar_personId", "similar_season")
    ranked = found.withColumn("similar_rank", F.row_number().over(order)).where(F.col("similar_rank") <= k)
    return ranked.select("personId", "season", "similar_rank", "similar_personId", "similar_season", "distance")


def similar_player_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every player season with 100 minutes, the five most similar seasons of other players."""
    use_utc(spark)
    checkpoint_root(spark)
    return nearest_others(standard_rates(current_player_lines(raw.read_box_scores(spark, source_dir))))
