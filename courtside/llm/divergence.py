"""How the vocabulary of each source departs from its language and from the other sources."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import cut_lineage, read_documents, text_slices, utf8_bytes

TERM = re.compile(rb"[a-z\x80-\xff]+")  # in lower-cased UTF-8: letters A to Z and all beyond ASCII
GAP = re.compile(rb"[^a-z\x80-\xff]")
UNIT = 1_000_000_000
PIECE_BYTES = 1 << 22
PAIRS = "lang string, source string, item string, value long"


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a text, a few megabytes at a time; the cuts lie between terms."""
    text, start = text.lower(), 0
    while start < len(text):
        gap = GAP.search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield TERM.findall(text, start, end)
        start = end


def term_counts(docs: DataFrame, held_terms: int = 400_000) -> DataFrame:
    """(lang, source, term, n, docs): occurrences, and documents with the term.

    Every group has a row with an empty term, so that groups without terms are
    known too.  Each task adds up its own terms, passing the sums on whenever
    it holds ``held_terms``.  The rows of one term of a language lie together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = {}

        def sums() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, found) in groups.items():
                columns = [pa.array([lang] * len(found)), pa.array([source] * len(found))]
                columns += [pa.array(list(found), pa.binary()).cast(pa.string())]
                columns += [pa.array([c[term] for term in found], pa.int64()) for c in (counts, found)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
            groups.clear()

        for part in text_slices(batches, "text", 4 << 20):
            names = zip(part["lang"].to_pylist(), part["source"].to_pylist())
            for name, text in zip(names, utf8_bytes(part["text"])):
                counts, found = groups.setdefault(name, (Counter(), Counter()))
                own = {b""}
                for terms in terms_of(text):
                    counts.update(terms)
                    own.update(terms)
                found.update(own)
            if sum(len(found) for _, found in groups.values()) >= held_terms:
                yield from sums()
        yield from sums()

    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return (
        rows.mapInArrow(run, "lang string, source string, term string, n long, docs long")
        .repartition("lang", "term")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )


def share(count: Column | str, total: Column | str, kinds: Column | str) -> Column:
    """A smoothed share in billionths, 1 at least: 1 + 10**9 * (count + 1) div (total + kinds), exact."""
    count, total, kinds = (F.col(c) if isinstance(c, str) else c for c in (count, total, kinds))
    above = F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")
    return F.call_function("div", above, (total + kinds).cast("decimal(20,0)")) + 1


def excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def top_terms(terms: DataFrame, groups: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` terms of each group with the greatest excess over their language's share.

    All terms with the same two counts form one cell, for which the value is
    worked out once.  Cells of equal value are merged and ranked by how many
    terms lie before them; only those within the limit are expanded again.
    """
    cell = ["lang", "source", "n", "lang_n"]
    p, q = share("n", "total", "kinds"), share("lang_n", "lang_total", "kinds")
    cells = (
        terms.groupBy(*cell)
        .agg(F.count("*").alias("terms"))
        .join(groups, ["lang", "source"])
        .withColumns({"p": p, "q": q})
        .where("p > q")
        .select(*cell, "terms", excess(F.col("p"), F.col("q")).alias("value"))
    )
    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    earlier = falling.rowsBetween(Window.unboundedPreceding, -1)
    values = (
        cells.groupBy("lang", "source", "value")
        .agg(F.sum("terms").alias("terms"))
        .withColumn("place", F.row_number().over(falling))
        .where(F.col("place") <= limit)  # each value has a term at least
        .withColumn("before", F.coalesce(F.sum("terms").over(earlier), F.lit(0)))
        .where(F.col("before") < limit)
        .select("lang", "source", "value", "before")
    )
    open_cells = cells.join(values, ["lang", "source", "value"]).drop("terms")
    by_name = Window.partitionBy("lang", "source", "value").orderBy("term")
    return (
        terms.join(open_cells, cell)
        .withColumn("place", F.row_number().over(by_name))
        .where(F.col("place") <= limit)
        .withColumn("rank", F.col("before") + F.col("place"))
        .where(F.col("rank") <= limit)
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )


def exact_shares(counts: np.ndarray, total: int, kinds: int) -> np.ndarray:
    """``share`` of many counts; each different count is worked out once."""
    cells, place = np.unique(counts, return_inverse=True)
    return np.array([1 + UNIT * (int(c) + 1) // (total + kinds) for c in cells], np.int64)[place]


def compare_sources(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """For each two sources of a language, the excess of the first summed over the given terms."""
    names, totals = groups["name"].to_pylist(), groups["total"].to_pylist()
    kinds = groups["kinds"][0].as_py() if names else 0
    number = {name: k for k, name in enumerate(names)}
    spelling = terms["term"].combine_chunks().dictionary_encode()
    row = spelling.indices.to_numpy() if terms.num_rows else np.zeros(0, np.int64)
    column = np.array([number[s] for s in terms["source"].to_pylist()], np.int64)
    order, sums = np.argsort(row, kind="stable"), np.zeros((len(names), len(names)), np.int64)
    row, column, n = row[order], column[order], terms["n"].to_numpy()[order]
    step = max(1, (1 << 20) // max(len(names), 1))
    for first in range(0, len(spelling.dictionary) if terms.num_rows else 0, step):
        here = slice(*np.searchsorted(row, [first, first + step]))
        counts = np.zeros((min(step, len(spelling.dictionary) - first), len(names)), np.int64)
        counts[row[here] - first, column[here]] = n[here]
        shares = np.stack([exact_shares(c, total, kinds) for c, total in zip(counts.T, totals)])
        for k, own in enumerate(shares):
            sums[k] += ((own - shares) ** 2 // shares).sum(1)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = groups["lang"][0].as_py() if names else ""
    columns = [[lang] * len(a), [names[k] for k in a], [names[k] for k in b], sums[a, b]]
    kinds_of = (pa.string(), pa.string(), pa.string(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds_of)], ["lang", "source", "item", "value"])


def source_pairs(terms: DataFrame, groups: DataFrame, buckets: int) -> DataFrame:
    """Every source of a language against every other one, over all kept terms."""
    bucket = F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
    dealt = terms.select("lang", bucket.alias("bucket"), "source", "term", "n").groupBy("lang", "bucket")
    sides = groups.select("lang", every.alias("bucket"), F.col("source").alias("name"), "total", "kinds").groupBy("lang", "bucket")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        dealt.cogroup(sides)
        .applyInArrow(compare_sources, PAIRS)
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank")
    )


def audit_sources(docs: DataFrame, min_docs: int = 3, limit: int = 200, bucket_terms: int = 1 << 18) -> DataFrame:
    """(lang, source, part, item, value, rank) over ``docs(text, lang, source)``.

    A language keeps the terms that at least ``min_docs`` of its documents
    hold.  A group is the documents of one language and source.  Part 'term'
    lists the ``limit`` terms that most exceed their share in the language;
    part 'pair' compares the group's shares with those of each other source of
    the language, over all kept terms.  The value of shares p against q is
    (p - q)**2 div q, in whole billionths; greater values rank first, ties by
    item.

    Nulls count as empty text.  A group without kept terms has no 'term' rows,
    but is compared like any other; an empty table gives no rows.  Repeated rows
    count as often as they occur.  Extra columns are ignored.
    """
    counts = cut_lineage(term_counts(docs))
    whole = Window.partitionBy("lang", "term")
    found = counts.where("term != ''").withColumns(
        {
            "lang_n": F.sum("n").over(whole),
            "lang_docs": F.sum("docs").over(whole),
            "first": F.row_number().over(whole.orderBy("source")) == 1,
        }
    )
    kept = cut_lineage(found.where(F.col("lang_docs") >= min_docs).drop("docs", "lang_docs"))
    languages = kept.groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count_if("first").alias("kinds")
    )
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        counts.where("term = ''")
        .select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .fillna(0)
    )
    groups = cut_lineage(groups)
    buckets = 1 + kept.where("first").count() // bucket_terms
    return top_terms(kept, groups, limit).union(source_pairs(kept, groups, buckets))


def divergence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which words set each source apart, and how far the sources of a language lie from one another."""
    found = audit_sources(read_documents(spark, source_dir))
    return found.withColumn("rank", F.col("rank").cast("int"))
