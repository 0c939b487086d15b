"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import cut_lineage, read_documents, text_slices, utf8_bytes

# Everything but ASCII letters and digits and non-ASCII characters separates words.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
BLOCK = 2
SPANS = "array<struct<start:long,end:long>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class WindowSearch:
    """Search for word sequences of one length.

    ``shift`` tells for each block of words how far its last occurrence in any
    sequence lies from the end; a block that is in none lets the search jump
    by almost a whole sequence.  Where the shift is zero, the words up to there
    are looked up among all sequences, so a block that ends many of them costs no more.
    """

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]) -> None:
        self.length = length
        self.block = min(BLOCK, length)
        self.windows = windows
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        for window in windows:
            for end in range(self.block, length + 1):
                key = window[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.jump), length - end)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(first word, items) of every occurrence, from left to right."""
        shift, block, jump, end = self.shift.get, self.block, self.jump, self.length
        last = len(words)
        while end <= last:
            key = tuple(words[end - block : end])
            move = shift(key, jump)
            if not move:
                owners = self.windows.get(tuple(words[end - self.length : end]))
                if owners is not None:
                    yield end - self.length, owners
                move = 1
            end += move


def build_searches(items: list[tuple[str | None, str | None]], length: int) -> list[WindowSearch]:
    """One search per sequence length: ``length``, and those of items with fewer words."""
    windows: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of((text or "").encode())
        size = min(length, len(words))
        for first in range(len(words) - size + 1 if size else 0):
            windows[size][tuple(words[first : first + size])].update([item] if item is not None else [])
    return [WindowSearch(size, dict(own)) for size, own in sorted(windows.items())]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def item_blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's items in blocks of about ``max_bytes`` of text; one empty block if there are none."""
    block: list[tuple[str | None, str | None]] = []
    held, given = 0, False
    rows: Iterator[Row] = benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    for item, text in rows:
        block.append((item, text))
        held += len(text or "")
        if held >= max_bytes:
            yield block
            block, held, given = [], 0, True
    if block or not given:
        yield block


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """Add what ``benchmark(item_id, text)`` has in common with each text of ``docs(text, ...)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case.  An item's windows are its runs of ``window`` words, or all
    its words if they are fewer.  New columns: ``n_words``; ``hits``, the word
    ranges (end exclusive) covered by occurring windows; ``items``, the sorted
    ids of the items they come from.  Null texts have no words; items without
    words never occur; a null item_id counts as a hit without a name.  Input
    columns named like the new ones are replaced.

    The search tables are sent to the tasks for about ``block_bytes`` of
    benchmark text at a time.  A larger benchmark takes one pass per block,
    each adding to the findings of the one before.
    """
    kept = docs.select(*(c for c in docs.columns if c not in ("n_words", "hits", "items")))
    names = kept.columns
    found = kept.withColumns(
        {"n_words": F.lit(0).cast("long"), "hits": F.array().cast(SPANS), "items": F.array().cast("array<string>")}
    )
    schema = found.schema
    first = True
    for block in item_blocks(benchmark, block_bytes):
        if not first:
            found = cut_lineage(found)
        first = False
        found = found.mapInArrow(searcher(block, window, names), schema)
    return found


def searcher(items: list[tuple[str | None, str | None]], window: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = build_searches(items, window)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for part in text_slices(batches, "text", 8 << 20):
            counts, hits, owners = [], part["hits"].to_pylist(), part["items"].to_pylist()
            for row, text in enumerate(utf8_bytes(part["text"])):
                words = words_of(text)
                counts.append(len(words))
                new = [(s.length, at, who) for s in searches for at, who in s.find(words)]
                if new:
                    old = [(x["start"], x["end"]) for x in hits[row]]
                    merged = merge_spans([*old, *((at, at + size) for size, at, _ in new)])
                    hits[row] = [{"start": a, "end": b} for a, b in merged]
                    owners[row] = sorted(set(owners[row]).union(*(who for *_, who in new)))
            columns = [
                *(part[c] for c in names),
                pa.array(counts, pa.int64()),
                pa.array(hits, pa.list_(span)),
                pa.array(owners, pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_words", "hits", "items"])

    return run


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and which items those are from."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = find_contamination(read_documents(spark, source_dir).select("doc_id", "text"), benchmark)
    covered = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
