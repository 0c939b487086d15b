"""Documents that share most of their word shingles, by an exact similarity join on adaptive prefixes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from courtside.llm.components import component_roots
from courtside.llm.simhash import merge_links
from courtside.llm.tables import cut_lineage, read_documents, text_slices, utf8_bytes

SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIECE_BYTES = 1 << 22
LEVEL_BITS = 6
FILTER_BITS = 1 << 27
MATCH_SHARE = 10  # a link needs matches for one in so many of its shingles at least
STRAY_MATCHES = 0.02  # other documents that hold a shingle not known to be common, on average


class WordHashes(dict):
    """64-bit hashes of words, remembered while they are few."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the text's different shingles; of all its words as one if they are fewer."""
    text, start, parts = text.lower(), 0, []
    while start < len(text):
        gap = SPACE.search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        words = text[start:end].split()
        parts.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
        start = end
    words = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    if not len(words):
        return words
    width = min(width, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        # the factor makes the order of the words count
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    hashes = WordHashes()
    for part in text_slices(batches, "text", 8 << 20):
        yield part, [shingle_set(text, width, hashes) for text in utf8_bytes(part["text"])]


def common_shingles(docs: DataFrame, width: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``limit`` of the most common shingles, sorted, and the size class of each one's count.

    A task counts the shingles of some thousand documents at a time and passes
    on those that occur in more than one of them, so what is common in the
    corpus is found without a shuffle of all shingles.  The counts only decide
    in which order shingles are compared, never the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def repeated() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

        for _, sets in shingle_sets(batches, width):
            held.extend(sets)
            if sum(map(len, held)) > 1 << 22:
                yield repeated()
        yield repeated()

    counts = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts.select("shingle", F.floor(F.log2("n") + 1).cast("int").alias("level")))
    total, least = 0, 64
    for level, found in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += found
        if total > limit:
            break
        least = level
    table = counts.where(F.col("level") >= least).toArrow()
    shingles, levels = table["shingle"].to_numpy().view(np.uint64), table["level"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], levels[order].astype(np.uint64)


def ranked(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The shingles as numbers in an order that all documents share: rare ones first."""
    known, levels = common
    level = np.zeros(len(shingles), np.uint64)
    if len(known):
        place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        level = np.where(known[place] == shingles, levels[place], 0).astype(np.uint64)
    return np.sort(level << np.uint64(64 - LEVEL_BITS) | shingles >> np.uint64(LEVEL_BITS))


def fewest_matches(size: int) -> int:
    """How many shingles of their prefixes two linked documents share at least, the smaller one having ``size``."""
    return max(1, size // MATCH_SHARE)


def adaptive_prefix(order: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """(matches, prefix): the first shingles, and how many of them a link needs to share.

    Of n shingles a link shares n * percent / 100 or more, so the first of them
    must lie among the n - that + 1 first of both documents, and m matches
    among m - 1 further ones.  The longer prefix costs more rows to
    compare; asking for more matches leaves fewer candidates, each of which
    costs a whole set.  The cheapest of three lengths is taken.
    """
    n = len(order)
    spare, least = n - -(-n * percent // 100), fewest_matches(n)
    level = (order >> np.uint64(64 - LEVEL_BITS)).astype(np.int64)
    holders = np.cumsum(np.where(level > 0, 2.0**level, STRAY_MATCHES))
    choices = [m for m in (least, 3 * least // 2, 2 * least) if spare + m <= n]
    matches = min(choices, key=lambda m: spare + m + n * holders[spare + m - 1] / m)
    return matches, order[: spare + matches]


def with_prefixes(docs: DataFrame, width: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc_id, id, n, matches, prefix) for every row; ``id`` names the set of shingles, null if empty."""
    held = docs.sparkSession.sparkContext.broadcast(common)
    names = ["doc_id", "id", "n", "matches", "prefix"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in shingle_sets(batches, width):
            found = [adaptive_prefix(ranked(s, held.value), percent) if len(s) else (0, s) for s in sets]
            ends = np.cumsum([0, *(len(prefix) for _, prefix in found)]).astype(np.int32)
            shingles = np.concatenate([prefix for _, prefix in found]).view(np.int64)
            columns = [part["doc_id"], pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())]
            columns += [pa.array([len(s) for s in sets], pa.int64()), pa.array([m for m, _ in found], pa.int64())]
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles)))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = StructType([docs.schema["doc_id"]]).add("id", "long").add("n", "long").add("matches", "long")
    return docs.mapInArrow(run, schema.add("prefix", ArrayType(LongType())))


def set_id(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def candidate_groups(rows: DataFrame, percent: int) -> DataFrame:
    """(id, n, hub): sets that may link meet in a group.

    All holders of one prefix shingle form a list, and a list is named by its
    smallest set, its hub.  Near-copies have most lists in common, so they meet
    under few hubs.  Sets that share fewer prefix shingles with others than any
    link would need are left out.  The others also leave the hubs under which
    they have least in common, as long as these hold less than half of the
    matches that a link needs: the rest holds a match that both sets kept.
    """
    held = rows.select("id", "matches", F.explode("prefix").alias("shingle"))
    lists = (
        held.groupBy("shingle")
        .agg(F.min("id").alias("hub"), F.max("id").alias("last"), F.min("matches").alias("asked"))
        .where("hub != last")
        .drop("last")
    )
    met = held.select("id", "shingle").join(lists, "shingle").distinct()
    met = cut_lineage(met.groupBy("id", "hub").agg(F.count("*").alias("shared"), F.min("asked").alias("asked")))
    own = rows.groupBy("id").agg(F.first("matches").alias("matches"), F.first("n").alias("n"))
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / MATCH_SHARE))
    whole = Window.partitionBy("id")
    rising = whole.orderBy("shared", "hub").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        met.join(own, "id")
        .withColumns({"least": least, "all": F.sum("shared").over(whole), "asked": F.min("asked").over(whole)})
        .where(F.col("all") >= F.greatest("least", F.least("asked", "matches")))
        .withColumn("so_far", F.sum("shared").over(rising))
        .where(2 * F.col("so_far") >= F.col("least"))
    )
    return cut_lineage(found.select("id", "n", "hub"))


def sets_of(docs: DataFrame, width: int, wanted: DataFrame) -> DataFrame:
    """(id, shingles) once for each set in ``wanted(id)``.

    A bit table of fixed size, made from the ids, lets the tasks leave out most
    other sets before anything is shuffled; the join leaves out the rest.
    """
    bit = F.pmod("id", F.lit(FILTER_BITS))
    words = wanted.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(id, {FILTER_BITS}) & 63 as int))").alias("bits"))
    table = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy()
    held = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in shingle_sets(batches, width):
            found = {}
            for shingles in sets:
                name = set_id(shingles) if len(shingles) else None
                if name is not None and int(held.value[name % FILTER_BITS >> 6]) >> (name % 64) & 1:
                    found[name] = shingles.tobytes()
            columns = [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "shingles"])

    found = docs.select("text").mapInArrow(run, "id long, shingles binary")
    return found.groupBy("id").agg(F.first("shingles").alias("shingles"))


def link_sets(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """A group label for each set, after comparing every two: the smallest position it is linked to."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, code, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(holders > 1) - 1  # shingles of one set alone cannot be shared
    row, code = row[holders[code] > 1], number[code[holders[code] > 1]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, columns):
        here = slice(*np.searchsorted(code, [first, first + columns]))
        holds = np.zeros((len(sets), min(columns, int(code[-1]) + 1 - first)), np.float32)
        holds[row[here], code[here] - first] = 1
        shared += holds @ holds.T
    labels = np.arange(len(sets))
    for first in range(0, len(sets), 512):
        both = shared[first : first + 512].astype(np.int64)
        a, b = np.nonzero(100 * both >= percent * (sizes[first : first + 512, None] + sizes - both))
        merge_links(labels, a + first, b)
    return labels


def linked_sets(groups: DataFrame, sets: DataFrame, percent: int, block_sets: int, block_shingles: int) -> DataFrame:
    """(a, b): links enough to connect all sets that links connect.

    A group beyond the block size is cut into blocks, and every two blocks are
    compared in a task of their own.
    """

    def link(group: pa.Table) -> pa.Table:
        names = group["id"].to_numpy()
        labels = link_sets([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], percent)
        linked = labels != np.arange(len(names))
        return pa.table({"a": names[linked], "b": names[labels[linked]]})

    sizes = groups.groupBy("hub").agg(F.count("*").alias("sets"), F.sum("n").alias("total")).where("sets > 1")
    blocks = F.greatest(F.ceil(F.col("sets") / block_sets), F.ceil(F.col("total") / block_shingles)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        groups.join(sizes.select("hub", blocks.alias("blocks")), "hub")
        .select("id", "hub", own.alias("own"), other.alias("other"))
        .select("id", "hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    return dealt.join(sets, "id").groupBy("hub", "low", "high").applyInArrow(link, "a long, b long")


def similar_documents(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    common_limit: int = 1 << 20,
    block_sets: int = 2048,
    block_shingles: int = 1 << 22,
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs(doc_id, text)``.

    Documents link when the different shingles of ``width`` words that they
    share are at least ``percent`` of those that either has; a text with fewer
    words is one shingle.  ``component_id`` is the smallest doc_id reachable
    over links.  Shingles are told apart by 64-bit hashes.

    Equal sets are joined first, so copies are never compared.  Each set has a
    prefix of its rarest shingles, as long as is cheapest for it; only sets
    that share enough of their prefixes are compared in full.

    Texts that are null or without words link with nothing, not even each
    other.  Repeated rows are copies; a null doc_id keeps its row and names no
    component unless all its partners are null.  Extra columns are ignored.
    """
    docs = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text"))
    rows = cut_lineage(with_prefixes(docs, width, percent, common_shingles(docs, width, common_limit)))
    groups = candidate_groups(rows.where("id is not null"), percent)
    sets = sets_of(docs, width, groups.select("id").distinct())
    roots = component_roots(linked_sets(groups, sets, percent, block_sets, block_shingles))
    first = rows.where("id is not null").groupBy("id").agg(F.min("doc_id").alias("first_id"))
    named = first.join(roots, F.col("id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "id"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = named.join(smallest, "root").select("id", "component_id")
    return rows.join(components, "id", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def similar_document_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their shingles of four words."""
    return similar_documents(read_documents(spark, source_dir), width=4, percent=85)
