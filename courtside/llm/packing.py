"""Pack tokenised documents into fixed-length training sequences by minimum bin slack."""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read_documents, text_slices

# The split pattern that belongs to the byte-level vocabulary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A run of Unicode white space so long that the pattern's look-ahead would run out of stack.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}")
# The token beyond the ranks that the vocabulary's own tokenizer finds in texts.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


def encoder(ranks: bytes, special_tokens: dict[str, int]) -> Callable[[str], list[int]]:
    """The byte-level BPE encoder for a rank file's content; each special string is one id."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    found = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=special_tokens)

    def encode(text: str) -> list[int]:
        ids, start = [], 0
        for gap in LONG_GAP.finditer(text):
            # as in the pattern, the last white space before a word goes with that word
            end = gap.end() - (gap.end() < len(text))
            ids += found.encode(text[start : gap.start()], allowed_special="all")
            ids += found._encode_single_piece(text[gap.start() : end])
            start = end
        return ids + found.encode(text[start:], allowed_special="all")

    return encode


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``capacity`` from below.

    The sums that can be reached are the set bits of one integer; a length
    available n times adds shifted copies of it, doubling the number shifted.
    Going back through the stages recovers the count taken of each length.
    """
    mask = (1 << (capacity + 1)) - 1
    reach, stages = 1, []
    for length in sorted(counts, reverse=True):
        if length > capacity or reach >> capacity:
            continue
        stages.append((length, reach))
        left, step = min(counts[length], capacity // length), 1
        while left:
            step = min(step, left)
            reach |= (reach << (length * step)) & mask
            left -= step
            step *= 2
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(stages):
        number = 0
        while not before >> total & 1:
            total -= length
            number += 1
        if number:
            taken[length] = number
    return taken


def fill_windows(tails: list[tuple[int, int]], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Deal ``tails`` of (item, length) to windows of (item, start, length).

    Each window takes the longest tail left and the multiset of lengths that
    fills the rest best; the same multiset is used as often as the counts
    allow.  If a gap remains, the longest other tail is cut to fill it, so only
    the last window can have a gap.
    """
    held: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for item, length in reversed(tails):
        held[length].append((item, 0))
    while held:
        longest = max(held)
        counts = {length: len(items) for length, items in held.items()}
        counts[longest] -= 1
        taken = best_fill({k: n for k, n in counts.items() if n}, window - longest)
        taken[longest] = taken.get(longest, 0) + 1
        gap = window - sum(length * n for length, n in taken.items())
        for _ in range(1 if gap else min(len(held[k]) // n for k, n in taken.items())):
            placed = [(*held[k].pop(), k) for k, n in taken.items() for _ in range(n)]
            for k in taken:
                if k in held and not held[k]:
                    del held[k]
            if gap and held:
                length = max(held)
                item, start = held[length].pop()
                if not held[length]:
                    del held[length]
                placed.append((item, start, gap))
                held[length - gap].append((item, start + gap))
            yield placed


def pack_documents(
    docs: DataFrame,
    rank_file: str,
    window: int = 1024,
    end_id: int = 0,
    block_tokens: int = 1 << 22,
    special_tokens: dict[str, int] | None = None,
) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``window`` tokens.

    A document is its byte-level BPE ids followed by ``end_id``; a null text has
    just ``end_id``.  The strings in ``special_tokens`` are encoded as the ids
    given there; without it they are ordinary text.  Returns a row per
    piece: doc_id, start (ids of its document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the
    sequence.  Each id lies in one piece; pieces of a sequence leave no gaps.

    Full windows are cut off long documents.  What is left over is packed by
    minimum bin slack in blocks of about ``block_tokens`` tokens, inside the
    scan task: nothing is shuffled, and at most one sequence per block is not
    full.  Repeated rows are packed as often as they occur.  Extra columns are
    ignored.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks, special_tokens or {})
        sequence = TaskContext.get().partitionId() << 33
        tails: list[tuple[int, int, np.ndarray]] = []
        held, rows = 0, []

        def flush_tails() -> None:
            nonlocal sequence, held
            lengths = [(item, len(ids) - start) for item, (_, start, ids) in enumerate(tails)]
            for placed in fill_windows(lengths, window):
                offset = 0
                for item, begin, length in placed:
                    doc_id, start, ids = tails[item]
                    piece = ids[start + begin : start + begin + length]
                    rows.append((doc_id, start + begin, length, piece.tobytes(), len(ids), sequence, offset))
                    offset += length
                sequence += 1
            tails.clear()
            held = 0

        for part in text_slices(batches, "text", 4 << 20):
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                full = len(ids) // window * window
                for start in range(0, full, window):
                    piece = ids[start : start + window].tobytes()
                    rows.append((doc_id, start, window, piece, len(ids), sequence, 0))
                    sequence += 1
                if full < len(ids):
                    tails.append((doc_id, full, ids))
                    held += len(ids)
                if held >= block_tokens:
                    flush_tails()
            yield to_batch(rows)
            rows.clear()
        flush_tails()
        yield to_batch(rows)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(run, PIECES)


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in PIECES.split(", ")]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each piece's ids by their CRC-32."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packing_report(
    spark: SparkSession, source_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Where every token of every document lies after packing into 1,024-token sequences."""
    docs = read_documents(spark, source_dir)
    return with_checksums(pack_documents(docs, rank_file or default_rank_file(), special_tokens=SPECIAL_TOKENS))
