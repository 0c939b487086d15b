"""Near-duplicate documents by SimHash fingerprints, linked through vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.llm.components import component_roots
from courtside.llm.tables import cut_lineage, read_documents, text_slices, utf8_bytes

HASH_SEED = 42
LANES = (np.arange(8) * 256).astype(np.int64)
BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is set if more than half of the shingles' XXH64 values have it; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total = len(words) - width + 1
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    set_bits = np.zeros(64, np.int64)
    for first in range(0, total, 1 << 17):
        size = min(1 << 17, total - first)
        lanes = np.fromiter(hashes, "<u8", size).view(np.uint8).reshape(-1, 8) + LANES
        counts = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256)
        set_bits += (counts @ BITS).ravel()
    return int.from_bytes(np.packbits(2 * set_bits > total, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) for every row."""
    rows = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 8 << 20):
            prints = np.array([fingerprint(x, shingle) for x in utf8_bytes(part["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"]
            )

    return rows.mapInArrow(run, StructType([rows.schema["doc_id"]]).add("fingerprint", "long"))


def distances(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point).astype(np.int64)


def split_radius(gaps: np.ndarray) -> int | None:
    """The median distance, lowered if nothing would lie beyond it; None if all are equally far."""
    radius = int(np.median(gaps))
    if radius >= gaps.max():
        radius = int(gaps.max()) - 1
    return None if radius < gaps.min() else radius


def build_tree(sample: np.ndarray, leaf: float, next_leaf: Iterator[int]) -> tuple | int:
    """(vantage point, radius, inner, outer) down to numbered leaves of about ``leaf`` points."""
    if len(sample) > max(leaf, 1):
        gaps = distances(sample, sample[0])
        radius = split_radius(gaps)
        if radius is not None:
            inner = build_tree(sample[gaps <= radius], leaf, next_leaf)
            return sample[0], radius, inner, build_tree(sample[gaps > radius], leaf, next_leaf)
    return next(next_leaf)


def route(prints: np.ndarray, tree: tuple | int, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Send every fingerprint to its leaf.

    By the triangle inequality a point outside a ball can only be within
    ``reach`` of inner points that lie less than ``reach`` from the boundary;
    those go to both sides.
    """
    if not len(prints):
        return
    if isinstance(tree, int):
        yield tree, prints
        return
    point, radius, inner, outer = tree
    gaps = distances(prints, point)
    yield from route(prints[gaps <= radius], inner, reach)
    yield from route(prints[gaps > radius - reach], outer, reach)


def merge_links(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups that the pairs (a, b) connect; a label is the smallest index of its group."""
    while True:
        a, b = labels[a], labels[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        a, b = low[low != high], high[low != high]
        if not len(a):
            return
        np.minimum.at(labels, b, a)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def link_near(prints: np.ndarray, rows: np.ndarray, labels: np.ndarray, reach: int, leaf: int = 1024) -> None:
    """Link all of ``prints[rows]`` within ``reach`` bits, splitting by vantage points while it helps."""
    if len(rows) > leaf:
        gaps = distances(prints[rows], prints[rows[0]])
        radius = split_radius(gaps)
        if radius is not None:
            inner, outer = rows[gaps <= radius], rows[gaps > radius - reach]
            if max(len(inner), len(outer)) < 0.9 * len(rows):
                link_near(prints, inner, labels, reach, leaf)
                link_near(prints, outer, labels, reach, leaf)
                return
    own = prints[rows]
    step = max(1, (1 << 20) // max(len(rows), 1))
    for first in range(0, len(rows), step):
        near = np.bitwise_count(own[first : first + step, None] ^ own[None, first:]) <= reach
        a, b = np.nonzero(near)
        merge_links(labels, rows[first + a], rows[first + b])


def near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_bits: int = 2,
    leaf_rows: int = 4096,
    sample_rows: int = 65536,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs(doc_id, text)``.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id reachable over links.

    Fingerprints are grouped first, so copies never meet in one task.  A
    vantage-point tree over a bounded sample deals the distinct fingerprints
    to shards, with copies of those near a boundary; each shard finds its
    exact links and reports a group label per linked fingerprint.  Labels
    that share a fingerprint are then joined over the whole corpus.

    doc_id may have any type that can be ordered.  A null or wordless text has fingerprint zero and links like any other.  A
    null doc_id keeps its row and never names a component unless all its
    partners are null too.  Extra columns are ignored.
    """
    rows = cut_lineage(with_fingerprints(docs, shingle))
    prints = cut_lineage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    total = prints.count()
    sample = prints.select("fingerprint").orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample_rows)
    points = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    tree = build_tree(points, leaf_rows * len(points) / max(total, 1), iter(range(1 << 31)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            for leaf, members in route(own, tree, max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(members), leaf, np.int32)), pa.array(members.view(np.int64))],
                    ["shard", "fingerprint"],
                )

    def link(shard: pa.Table) -> pa.Table:
        own = np.unique(shard["fingerprint"].to_numpy()).view(np.uint64)
        labels = np.arange(len(own))
        link_near(own, np.arange(len(own)), labels, max_bits)
        linked = np.bincount(labels, minlength=len(own))[labels] > 1
        columns = [own[linked].view(np.int64), own[labels[linked]].view(np.int64)]
        return pa.table(dict(zip(("fingerprint", "label"), columns)))

    members = cut_lineage(
        prints.select("fingerprint")
        .mapInArrow(deal, "shard int, fingerprint long")
        .groupBy("shard")
        .applyInArrow(link, "fingerprint long, label long")
        .groupBy("fingerprint")
        .agg(F.collect_set("label").alias("labels"))
        .select("fingerprint", "labels", F.array_min("labels").alias("label"))
    )
    edges = members.where(F.size("labels") > 1).select(
        F.col("label").alias("a"), F.explode("labels").alias("b")
    )
    roots = component_roots(edges)
    grouped = (
        prints.join(members.select("fingerprint", "label"), "fingerprint", "left")
        .join(roots, F.col("label") == F.col("node"), "left")
        .select("fingerprint", "first_id", F.coalesce("root", "label", "fingerprint").alias("group"))
    )
    first = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    components = grouped.join(first, "group").select("fingerprint", "component_id")
    return rows.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and near-duplicate component."""
    found = near_duplicates(read_documents(spark, source_dir))
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", text.alias("fingerprint"), "component_id")
