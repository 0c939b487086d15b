"""Exact top-k inner-product search over length-sorted buckets of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import cut_lineage

HITS = "query_id long, vec_id long, score long"


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of float64."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


class Queries:
    """A block of queries with the best scores found for each so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors**2).sum(1))
        self.least = np.full(len(ids), -np.inf)  # no lower score can be among a query's k best
        self.best = np.full((len(ids), k), -np.inf)
        self.main = abs(vectors).argmax(1) if vectors.size else np.zeros(len(ids), np.int64)

    def raise_least(self, rows: np.ndarray, scores: np.ndarray) -> None:
        top = np.concatenate([self.best[rows], scores], axis=1)
        self.best[rows] = np.partition(top, -self.k, axis=1)[:, -self.k :]
        self.least[rows] = np.maximum(self.least[rows], self.best[rows].min(1))

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(query, vec_id, score) of all products in a bucket that may still count.

        ``least / (query length * bucket length)`` is the cosine a vector must
        reach.  Above 1 the query skips the bucket.  A high value bounds the
        vector's share in the query's main coordinate, so that is compared
        first; a low one only bounds its length.
        """
        lengths = np.sqrt((vectors**2).sum(1))
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(self.least / (self.lengths * lengths.max()), nan=-np.inf, posinf=np.inf)
        cosine[(self.lengths == 0) | (lengths.max() == 0)] = -np.inf
        open_rows = np.flatnonzero(cosine <= 1 + 1e-9)
        narrow = open_rows[cosine[open_rows] >= 0.8]
        unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        for row in narrow:
            need, main = min(cosine[row] - 1e-9, 1.0), self.main[row]
            share = self.vectors[row, main] / self.lengths[row]
            # the least share in that coordinate of a unit vector within the angle of the query
            least = need * abs(share) - np.sqrt((1 - need**2) * max(0.0, 1 - share**2))
            near = np.flatnonzero(unit[:, main] * np.sign(share) >= least - 1e-9)
            yield from self.verify(np.array([row]), ids[near], vectors[near])
        wide = np.setdiff1d(open_rows, narrow)
        for first in range(0, len(wide), 512):
            rows = wide[first : first + 512]
            with np.errstate(divide="ignore", invalid="ignore"):
                shortest = np.where(self.least[rows] > 0, self.least[rows] / self.lengths[rows], 0).min()
            long_enough = lengths >= shortest - 1e-9
            yield from self.verify(rows, ids[long_enough], vectors[long_enough])

    def verify(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        if not len(ids):
            return
        scores = self.vectors[rows] @ vectors.T
        scores[self.ids[rows][:, None] == ids[None, :]] = -np.inf
        self.raise_least(rows, scores)
        row, place = np.nonzero((scores >= self.least[rows][:, None]) & np.isfinite(scores))
        yield self.ids[rows[row]], ids[place], scores[row, place].astype(np.int64)


def top_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    query_block: int = 1 << 15,
    bucket: int = 4096,
) -> DataFrame:
    """The ``k`` highest inner products of each query with ``vectors(vec_id, vector)``.

    ``queries`` has the ids that are to be queries.  Vectors are arrays of
    integers; shorter ones count as padded with zeros, and products must stay
    below 2**53.  Returns (query_id, rank from 1, vec_id, score), ties going to
    the smaller vec_id; a query is no candidate of its own.  A repeated vec_id
    counts once, with its smallest vector; null ids and vectors take no part.

    Vectors are range-partitioned by length and searched in buckets of similar
    length.  Queries are sent to the tasks ``query_block`` at a time, each with
    a first bound from the longest vectors; a block is answered in full before
    the next one is fetched.
    """
    rows = vectors.select("vec_id", "vector").dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", padding))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = cut_lineage(
        rows.withColumn("square", square)
        .repartitionByRange(F.desc("square"), "vec_id")
        .sortWithinPartitions(F.desc("square"), "vec_id")
    )
    longest = rows.orderBy(F.desc("square"), "vec_id").limit(1024).toArrow()
    asked = cut_lineage(rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi"))
    blocks = -(-asked.count() // query_block)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = vectors.sparkSession.createDataFrame([], f"{HITS}, rank int")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        found = rows.mapInArrow(searcher(own, longest, k, bucket), HITS)
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best = best.union(cut_lineage(ranked))
    return best.select("query_id", "rank", "vec_id", "score")


def ids_and_vectors(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    table = pa.table(table) if isinstance(table, pa.Table) else pa.Table.from_batches([table])
    table = table.combine_chunks()
    vectors = table["vector"].chunk(0) if table.num_rows else pa.array([], table["vector"].type)
    return table["vec_id"].to_numpy(), matrix(vectors)


def searcher(own: pa.Table, longest: pa.Table, k: int, bucket: int):
    query_ids, query_vectors = ids_and_vectors(own)
    first_ids, first_vectors = ids_and_vectors(longest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(query_ids, query_vectors, k)
        for start in range(0, len(query_ids), 512):
            rows = np.arange(start, min(start + 512, len(query_ids)))
            for _ in queries.verify(rows, first_ids, first_vectors):
                pass
        queries.best[:] = -np.inf  # these vectors come again in their own buckets
        for batch in batches:
            for start in range(0, batch.num_rows, bucket):
                for hits in queries.search(*ids_and_vectors(batch.slice(start, bucket))):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in hits], ["query_id", "vec_id", "score"])

    return run


def quantised(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) with every component x as floor(64 x); rows with null or non-finite ones go."""
    values = embeddings.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return values.where(finite).select("vec_id", F.transform("v", lambda x: F.floor(x * 64)).alias("vector"))


def similar_vectors_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 vectors most similar to every twentieth one, by inner product of the quantised vectors."""
    vectors = quantised(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))
