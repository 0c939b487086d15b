"""Document quality by Bradley-Terry ranking of labelled preference pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.llm.tables import cut_lineage, in_fold, read_documents, text_slices, utf8_bytes

THRESHOLD = 0.3
ROOTS = slice(2, 9)  # small shares are told apart better by their square roots


def features(text: bytes) -> np.ndarray:
    """Length, character classes, word shape and repetition of a whole text."""
    size = max(len(text), 1)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    spaces, stops, high = counts[[9, 10, 11, 12, 13, 32]].sum(), counts[[44, 46]].sum(), counts[128:].sum()
    words = text.lower().split()
    number = max(len(words), 1)
    lines = [x for x in text.split(b"\n") if x.strip()]
    doubled = sum(map(bytes.__eq__, words, words[1:]))
    values = np.array(
        [
            np.log1p(len(text)),
            np.log1p(len(lines)),
            upper / size,
            digits / size,
            stops / size,
            (counts.sum() - upper - lower - digits - spaces - stops - high) / size,
            high / size,
            doubled / number,
            1 - len(set(lines)) / max(len(lines), 1),
            len(set(words)) / number**0.8,
            min(size / number, 40) / 10,
            not words,
        ],
        float,
    )
    values[ROOTS] **= 0.5
    return values


@dataclass(frozen=True)
class QualityModel:
    """A linear document score; ``centre`` is the score at which a document is just accepted."""

    weights: np.ndarray
    centre: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 that reach the threshold exactly at ``centre``."""
        shift = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights - self.centre + shift, -500, 500)))


def rank_pairs(good: np.ndarray, bad: np.ndarray, pairs: int, penalty: float) -> np.ndarray:
    """Bradley-Terry weights: P(a good document beats a bad one) is the logistic of w.(good - bad)."""
    chance = np.random.default_rng(7)
    gaps = good[chance.integers(len(good), size=pairs)] - bad[chance.integers(len(bad), size=pairs)]
    weights = np.zeros(gaps.shape[1])
    ridge = penalty * np.eye(gaps.shape[1])
    for _ in range(30):
        lost = 1 / (1 + np.exp(np.clip(gaps @ weights, -500, 500)))
        slope = gaps.T @ lost / pairs - penalty * weights
        curve = (gaps * (lost * (1 - lost))[:, None]).T @ gaps / pairs + ridge
        step = np.linalg.solve(curve, slope)
        weights += step
        if abs(step).max() < 1e-6:
            break
    return weights


def score_column(weights: np.ndarray) -> Column:
    return sum((F.col("features")[k] * float(w) for k, w in enumerate(weights)), F.lit(0.0))


def rank_all(learned: DataFrame, weights: np.ndarray, penalty: float) -> np.ndarray:
    """The weights of ``rank_pairs`` for every pair of a good and a bad row of ``learned(quality, features)``.

    Newton steps from ``weights``.  In each, Spark adds up the rows by label and
    score, in some thousand narrow ranges; what a pair adds depends on its rows'
    scores alone, so pairs of ranges stand for the pairs of their rows.
    """
    size = len(weights)
    middle = np.array(learned.agg(*[F.avg(F.col("features")[k]) for k in range(size)]).first(), float)
    columns = [F.col("features")[k] - float(m) for k, m in enumerate(middle)]
    first, second = np.triu_indices(size)
    sums = [F.count(F.lit(1)), *map(F.sum, columns), *(F.sum(columns[i] * columns[j]) for i, j in zip(first, second))]
    named = [column.cast("double").alias(f"sum_{k}") for k, column in enumerate(sums)]
    for _ in range(30):
        # ranges of 1/64 around the middle, wider far from it
        place = F.round(256 * F.asinh((score_column(weights) - float(middle @ weights)) / 4)).alias("place")
        table = learned.groupBy("quality", place).agg(*named).toPandas().sort_values(["quality", "place"])
        (n, x, xx), (m, y, yy) = (
            (rows[:, 0], rows[:, 1 : size + 1], rows[:, size + 1 :])
            for rows in (table.loc[table["quality"] == label].to_numpy(float)[:, 2:] for label in (1, 0))
        )
        lost = 1 / (1 + np.exp(np.clip((x @ weights / n)[:, None] - y @ weights / m, -500, 500)))
        bend, pairs = lost * (1 - lost), n.sum() * m.sum()
        slope = ((lost @ m) @ x - (n @ lost) @ y) / pairs - penalty * weights
        curve = np.zeros((size, size))
        curve[first, second] = curve[second, first] = (bend @ m) @ xx + (n @ bend) @ yy
        mixed = x.T @ bend @ y
        step = np.linalg.solve((curve - mixed - mixed.T) / pairs + penalty * np.eye(size), slope)
        weights = weights + step
        if abs(step).max() < 1e-4 * (1 + abs(weights).max()):
            break
    return weights


def score_at(scores: DataFrame, rank: int) -> float:
    """The value of ``scores(score)`` that has ``rank`` others before it in order, found by ever narrower ranges."""
    score = F.col("score")
    low, high = scores.agg(F.min(score), F.max(score)).first()
    while low < high:
        place = F.floor((score - low) / ((high - low) / 4096))
        ranges = scores.where(score.between(low, high)).groupBy(place.alias("place"))
        for r in sorted(ranges.agg(F.count(score).alias("n"), F.min(score).alias("low"), F.max(score).alias("high")).collect()):
            if rank < r.n:
                low, high = r.low, r.high
                break
            rank -= r.n
    return low


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20000,
    pairs: int = 100_000,
    penalty: float = 1e-4,
) -> QualityModel:
    """Learn from ``docs(doc_id, text)`` whose id has a row in ``labels(doc_id, quality)``.

    Every label counts, and every pair of a good and a bad document.  The
    search for the weights starts from those that ``pairs`` pairs of at most
    ``max_labels`` labels give, which saves passes over the rest.  The threshold
    is the quantile of all labelled documents' scores that equals the share of
    bad ones.  Null labels are skipped; if either label is missing, every document
    is accepted.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("quality"))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 8 << 20):
            values = pa.array([features(x).tolist() for x in utf8_bytes(part["text"])], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part["id"], values], ["id", "features"])

    # texts are turned into a few numbers before the join, so it never moves them
    found = rows.mapInArrow(run, "id long, features array<double>").join(known.where("quality in (0, 1)"), "id")
    learned = cut_lineage(found)
    number = {r.quality: r.n for r in learned.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(number) < 2:
        return QualityModel(np.zeros(len(features(b""))), 0.0)
    drawn = learned.orderBy(F.xxhash64("id"), "id", "quality").limit(max_labels).toPandas()
    good, bad = (np.array(drawn["features"][drawn["quality"] == label].tolist()) for label in (1, 0))
    start = rank_pairs(good, bad, pairs, penalty) if len(good) and len(bad) else np.zeros(len(features(b"")))
    weights = rank_all(learned, start, penalty)
    scores = learned.select(score_column(weights).alias("score"))
    below, above = (score_at(scores, rank) for rank in (number[0] - 1, number[0]))
    return QualityModel(weights, below + (above - below) * number[1] / (number[0] + number[1]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1: accepted) to ``docs(text, ...)``.

    A null text scores as an empty one.  Input columns named like the results
    are replaced.
    """
    kept = docs.select(*(c for c in docs.columns if c not in ("score", "predicted")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 8 << 20):
            score = model.score(np.array([features(x) for x in utf8_bytes(part["text"])]))
            columns = [*part.columns, pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "score", "predicted"])

    schema = StructType(list(kept.schema)).add("score", "double").add("predicted", "integer")
    return kept.mapInArrow(run, schema)


def learned_from(docs: DataFrame, spark: SparkSession, source_dir: str) -> QualityModel:
    """The model that the labels of ``source_dir`` give; a fifth of the documents is held out."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return fit_quality(docs, labels.where(~in_fold(F.col("doc_id"), 5, 0)))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document and whether it is accepted."""
    docs = read_documents(spark, source_dir)
    scored = score_quality(docs.select("doc_id", "text"), learned_from(docs, spark, source_dir))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted")
