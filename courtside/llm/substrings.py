"""Remove passages that repeat across documents, by sorting suffixes with bucket pointers."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read_documents, text_slices, utf8_bytes

MULTIPLIER = 0xBF58476D1CE4E5B9
CORE = 20  # bytes of the anchor that stands for a window
HELD_BYTES = 32 << 20  # text whose anchors a task gathers before it passes them on
HELD_CORES = 4 << 20  # anchors that Spark may send to every task
PARTS = 16  # into which a bucket of passages is cut, to sort one at a time
NO_ID = (1 << 63) - 1  # stands for a null doc_id: no document comes after it


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes at each position, put together from those of powers of two."""
    power = data.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
    power ^= power >> np.uint64(29)
    width, done, total = 1, 0, None
    while done < size:
        factor = np.uint64(pow(MULTIPLIER, width, 1 << 64))
        if size & width:
            total = power if total is None else total[: len(power) - done] * factor + power[done:]
            done += width
        power = power[:-width] * factor + power[width:]
        width *= 2
    total = total[: len(data) - size + 1]
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def known_spans(text: bytes, known: pa.ListScalar, length: int) -> list[tuple[int, int]]:
    """Where the lines whose hashes are ``known`` lie."""
    if not known.is_valid:
        return []
    hashes, spans, start = set(known.values.to_pylist()), [], 0
    for line in text.split(b"\n"):
        if len(line) >= length and line_hash(line) in hashes:
            spans.append((start, start + len(line)))
        start += len(line) + 1
    return spans


def line_hash(line: bytes) -> int:
    """Signed, as Spark has no unsigned integers."""
    return xxhash.xxh64_intdigest(line) - (1 << 63)


def anchors(texts: list[bytes], length: int, known: list[list[tuple[int, int]]]) -> tuple[np.ndarray, ...]:
    """(text, core hash, first, last): the windows of ``length`` bytes that each anchor stands for.

    Windows inside a ``known`` span of their text are left out.

    The anchor of a window is the CORE-byte string in it with the lowest hash,
    the first of equals, so equal windows have equal anchors wherever they are.
    """
    sizes = np.array([len(x) for x in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    windows = len(data) - length + 1
    if windows <= 0:
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
    hashes = rolling_hashes(data, CORE)
    span = length - CORE + 1
    # with the position in the low half, one minimum finds the lowest hash and the first of equals
    low = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[:windows], low[span - width : span - width + windows])
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    wanted = owner[:windows] == owner[length - 1 :]
    for start, spans in zip(starts.tolist(), known):
        for a, b in spans:
            wanted[start + a : start + b - length + 1] = False
    inside = np.flatnonzero(wanted)
    if not len(inside):
        return anchors([], length, [])
    low = low[inside]
    begin = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (inside[1:] != inside[:-1] + 1)])
    end = np.r_[begin[1:], len(inside)] - 1
    text = owner[inside[begin]].astype(np.int64)
    core = hashes[(low[begin] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return text, core, inside[begin] - starts[text], inside[end] - starts[text]


def bucket_of(cores: np.ndarray, buckets: int) -> np.ndarray:
    return ((cores >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)


def by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(bucket, its part of each column), keeping the order of rows in a bucket."""
    order = np.argsort(buckets, kind="stable")
    own = buckets[order]
    edges = np.flatnonzero(np.r_[True, own[1:] != own[:-1], True]) if len(own) else [0]
    for first, last in zip(edges[:-1], edges[1:]):
        yield int(own[first]), *(c[order[first:last]] for c in columns)


def packed(values: np.ndarray) -> bytes:
    """Integers as compressed differences, which are small where rows follow the documents."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    body = pa.compress(steps.view(np.uint8).reshape(len(steps), -1).T.tobytes(), "lz4", asbytes=True)
    return len(values).to_bytes(8, "little") + body


def unpacked(blob: bytes) -> np.ndarray:
    number = int.from_bytes(blob[:8], "little")
    body = pa.decompress(blob[8:], 8 * number, "lz4", asbytes=True)
    return np.cumsum(np.frombuffer(body, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())


def in_groups(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in order of key, with the lowest and the highest document of each row's key."""
    order = np.argsort(keys, kind="stable")
    own = keys[order]
    first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if len(own) else np.zeros(0, np.int64)
    if not len(first):
        return order, docs, docs
    size = np.diff(np.r_[first, len(own)])
    lowest, highest = np.minimum.reduceat(docs[order], first), np.maximum.reduceat(docs[order], first)
    return order, np.repeat(lowest, size), np.repeat(highest, size)


def gathered(
    batches: Iterator[pa.RecordBatch], length: int, flush: Callable[[list[tuple]], Iterator[pa.RecordBatch]]
) -> Iterator[pa.RecordBatch]:
    """Give ``flush`` the (ids, anchors) of about HELD_BYTES of text at a time."""
    held, size = [], 0
    for part in text_slices(batches, "text", 2 << 20):
        texts = utf8_bytes(part["text"])
        known = [known_spans(text, lines, length) for text, lines in zip(texts, part["lines"])]
        held.append((part["id"].to_numpy(), anchors(texts, length, known)))
        size += sum(map(len, texts))
        if size >= HELD_BYTES:
            yield from flush(held)
            held, size = [], 0
    if held:
        yield from flush(held)


def known_lines(rows: DataFrame, length: int) -> DataFrame:
    """(id, lines): the hashes of each document's lines that a document with a smaller id has too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 8 << 20):
            ids, hashes = [], []
            for doc, text in zip(part["id"].to_pylist(), utf8_bytes(part["text"])):
                own = {line_hash(line) for line in text.split(b"\n") if len(line) >= length}
                ids += [doc] * len(own)
                hashes += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.int64())], ["id", "line"])

    lines = rows.mapInArrow(run, "id long, line long")
    repeated = lines.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = lines.join(repeated, "line").where("first < id")
    return later.groupBy("id").agg(F.collect_set("line").alias("lines"))


def shared_cores(rows: DataFrame, length: int, buckets: int) -> DataFrame:
    """(id, cores): the anchors of each document that other documents have too.

    A task settles anchors that several of its own documents share and sends
    on one of each, so a passage in many documents never fills a bucket.
    """

    def flush(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        cores = np.concatenate([found[1] for _, found in held])
        ids = np.concatenate([own[found[0]] for own, found in held])
        order, lowest, highest = in_groups(cores, ids)
        repeated = np.zeros(len(cores), bool)
        repeated[order] = lowest != highest
        leader = np.zeros(len(cores), bool)
        leader[order[np.flatnonzero(np.r_[True, np.diff(cores[order]) != 0])] if len(order) else []] = True
        rows = []
        for settled, chosen, bucket in (
            (False, leader, bucket_of(cores[leader], buckets)),
            (True, repeated, (ids[repeated] % buckets).astype(np.int32)),
        ):
            for key, core, doc in by_bucket(bucket, cores[chosen], ids[chosen]):
                rows.append((key, settled, core.tobytes(), packed(doc)))
        kinds = [pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] or [pa.array([], k) for k in kinds]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "settled", "cores", "ids"])

    def settle(table: pa.Table) -> pa.Table:
        ids, cores = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        open_ids, open_cores = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for settled, core, doc in zip(*(table[c].to_pylist() for c in ("settled", "cores", "ids"))):
            (ids if settled else open_ids).append(unpacked(doc))
            (cores if settled else open_cores).append(np.frombuffer(core, np.uint64))
        own_ids, own_cores = np.concatenate(open_ids), np.concatenate(open_cores)
        order, lowest, highest = in_groups(own_cores, own_ids)
        shared = order[lowest != highest]
        ids, cores = np.concatenate([*ids, own_ids[shared]]), np.concatenate([*cores, own_cores[shared]])
        return pa.table({"id": ids, "core": cores.view(np.int64)})

    return (
        rows.mapInArrow(lambda b: gathered(b, length, flush), "bucket int, settled boolean, cores binary, ids binary")
        .groupBy("bucket")
        .applyInArrow(settle, "id long, core long")
        .groupBy("id")
        .agg(F.collect_set("core").alias("cores"))
    )


def crowded_cores(shared: DataFrame, most: int, small: bool) -> DataFrame:
    """(id, crowded): those of each document's ``cores`` that more than ``most`` documents have.

    ``small`` says that there are few enough of them for every task to hold.
    """
    cores = shared.select("id", F.explode("cores").alias("core"))
    crowded = cores.groupBy("core").count().where(F.col("count") > most).select("core")
    found = cores.join(F.broadcast(crowded) if small else crowded, "core")
    return found.groupBy("id").agg(F.collect_list("core").alias("crowded"))


def marked_passages(part: pa.RecordBatch, length: int) -> Iterator[tuple[int, np.ndarray, bytes, np.ndarray, list[bytes]]]:
    """(row, keys, text, first windows, passages) for the anchors that ``cores`` names.

    A passage is the text of all windows of one anchor, and its key is the
    anchor's.  Anchors that are ``crowded`` give one passage for each window,
    with a key of its own, so the texts around a common phrase spread out.
    """
    texts = utf8_bytes(part["text"])
    known = [known_spans(text, lines, length) for text, lines in zip(texts, part["lines"])]
    text, core, first, last = anchors(texts, length, known)
    chosen = np.isin(core, part["cores"].flatten().to_numpy().view(np.uint64))
    text, core, first, last = text[chosen], core[chosen], first[chosen], last[chosen]
    crowded = np.isin(core, part["crowded"].flatten().to_numpy().view(np.uint64))
    times = np.where(crowded, last - first + 1, 1)
    text, core, crowded, last = (np.repeat(x, times) for x in (text, core, crowded, last))
    first = np.repeat(first - np.cumsum(times) + times, times) + np.arange(len(text))
    last = np.where(crowded, first, last)
    edges = np.searchsorted(text, np.arange(len(texts) + 1))
    for row, own in enumerate(texts):
        a, b = edges[row], edges[row + 1]
        if a < b:
            spans = zip(first[a:b].tolist(), (last[a:b] + length).tolist())
            passages = [own[x:y] for x, y in spans]
            for k in np.flatnonzero(crowded[a:b]).tolist():
                core[a + k] = xxhash.xxh64_intdigest(passages[k])
            yield row, core[a:b], own, first[a:b], passages


def suffix_buckets(data: np.ndarray, length: int) -> np.ndarray:
    """For each position, the place where the suffixes with its first ``length`` bytes begin in order.

    The first buckets hold the suffixes that share 8 bytes.  Each step sorts
    the suffixes of every bucket that is still shared by the buckets found
    further on in the text, which doubles the bytes that are compared.
    """
    padded = np.r_[data, np.zeros(length + 8, np.uint8)]
    starts = np.zeros(len(data) + length, np.uint64)
    for k in range(8):
        starts = starts << np.uint64(8) | padded[k : k + len(starts)]
    order = np.argsort(starts)
    pointers = np.empty(len(starts), np.int64)
    pointers[order] = first_of_runs(starts[order])
    depth = 8
    while depth < length:
        gap = min(depth, length - depth)
        size = np.bincount(pointers, minlength=len(pointers))
        active = np.flatnonzero(size[pointers[:-gap]] > 1)
        # a bucket's number and the number of a bucket further on fit in one integer
        pairs = pointers[active] << 32 | pointers[active + gap]
        order = np.argsort(pairs)
        pairs = pairs[order]
        refined = pointers.copy()
        refined[active[order]] = (pairs >> 32) + first_of_runs(pairs) - first_of_runs(pairs >> 32)
        pointers = refined
        depth += gap
    return pointers[: len(data)]


def first_of_runs(values: np.ndarray) -> np.ndarray:
    """For each place in sorted values, the first place with the same value."""
    new = np.r_[True, values[1:] != values[:-1]][: len(values)]
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))


def first_owners(marked: DataFrame, length: int, buckets: int) -> DataFrame:
    """(passage, start, stop, owner): the first document that has the windows start to stop of a passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[int, int, int]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            texts = list(held)
            keys, lowest, highest = (np.array(c, np.int64) for c in zip(*held.values()))
            rows = []
            for key, at, low, high in by_bucket(keys, np.arange(len(keys)), lowest, highest):
                own = [texts[k] for k in at]
                body = b"".join(own)
                sizes = np.array([len(x) for x in own], np.int64)
                packs = map(packed, (sizes, low, high))
                rows.append((key // PARTS, key % PARTS, len(body), pa.compress(body, "zstd", asbytes=True), *packs))
            held.clear()
            kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 4]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            names = ["bucket", "part", "bytes", "body", "sizes", "lowest", "highest"]
            yield pa.RecordBatch.from_arrays(columns, names)

        for part in text_slices(batches, "text", 2 << 20):
            ids = part["id"].to_pylist()
            for row, cores, _, _, passages in marked_passages(part, length):
                doc = ids[row]
                for passage, bucket in zip(passages, bucket_of(cores, buckets * PARTS).tolist()):
                    _, low, high = held.get(passage, (0, doc, doc))
                    held[passage] = (bucket, min(low, doc), max(high, doc))
            if len(held) >= 300_000:
                yield from flush()
        if held:
            yield from flush()

    def own(table: pa.Table) -> pa.Table:
        parts = table["part"].unique().to_pylist()
        return pa.concat_tables(own_part(table.filter(pa.compute.equal(table["part"], k))) for k in parts)

    def own_part(table: pa.Table) -> pa.Table:
        bodies = [pa.decompress(b, n, "zstd", asbytes=True) for b, n in zip(*(table[c].to_pylist() for c in ("body", "bytes")))]
        sizes, lowest, highest = (
            np.concatenate([unpacked(x) for x in table[c].to_pylist()]) for c in ("sizes", "lowest", "highest")
        )
        text, begins = b"".join(bodies), np.cumsum(sizes) - sizes
        names = [xxhash.xxh64_intdigest(text[a : a + n]) for a, n in zip(begins.tolist(), sizes.tolist())]
        names, first, place = np.unique(np.array(names, np.uint64), return_index=True, return_inverse=True)
        low, high = lowest[first], highest[first]
        np.minimum.at(low, place, lowest)
        np.maximum.at(high, place, highest)
        text = b"".join([text[a : a + n] for a, n in zip(begins[first].tolist(), sizes[first].tolist())])
        sizes = sizes[first]
        pointers = suffix_buckets(np.frombuffer(text, np.uint8), length)
        begins = np.cumsum(sizes) - sizes
        windows = sizes - length + 1
        passage = np.repeat(np.arange(len(sizes)), windows)
        offset = np.arange(len(passage)) - np.repeat(np.cumsum(windows) - windows, windows)
        order, earliest, _ = in_groups(pointers[begins[passage] + offset], low[passage])
        owner = np.empty(len(passage), np.int64)
        owner[order] = earliest
        edge = np.flatnonzero(np.r_[True, (passage[1:] != passage[:-1]) | (owner[1:] != owner[:-1])])
        last = np.r_[edge[1:], len(passage)] - 1
        useful = owner[edge] < high[passage[edge]]
        edge, last = edge[useful], last[useful]
        columns = (names[passage[edge]].view(np.int64), offset[edge], offset[last] + 1, owner[edge])
        return pa.table(dict(zip(("passage", "start", "stop", "owner"), columns)))

    schema = "bucket int, part int, bytes long, body binary, sizes binary, lowest binary, highest binary"
    found = marked.mapInArrow(run, schema).groupBy("bucket")
    return found.applyInArrow(own, "passage long, start long, stop long, owner long")


def passage_places(marked: DataFrame, length: int) -> DataFrame:
    """(id, version, passage, first): where each document has which passage.

    ``version`` tells rows apart that have one id but different texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 2 << 20):
            ids = part["id"].to_numpy()
            columns = [[np.zeros(0, np.int64)] for _ in range(4)]
            for row, _, text, first, passages in marked_passages(part, length):
                names = np.array([xxhash.xxh64_intdigest(x) for x in passages], np.uint64).view(np.int64)
                own = (np.full(len(first), ids[row]), np.full(len(first), version(text)), names, first)
                for column, values in zip(columns, own):
                    column.append(values)
            arrays = [pa.array(np.concatenate(c)) for c in columns]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "version", "passage", "first"])

    return marked.mapInArrow(run, "id long, version long, passage long, first long")


def version(text: bytes) -> int:
    return xxhash.xxh32_intdigest(text)


def repeated_spans(
    docs: DataFrame, length: int = 50, bucket_bytes: int = 16 << 20, crowd: int = 10_000
) -> DataFrame:
    """Add ``repeats`` to ``docs(doc_id, text)``: the byte spans that earlier documents have too.

    A byte is in a span if some string of ``length`` bytes that covers it also
    occurs in a document with a smaller doc_id.  Texts are UTF-8; a null text is
    empty.  Rows with one doc_id are never repeats of each other; a null
    doc_id comes after all others.  Other columns are dropped.

    Lines of ``length`` bytes or more that an earlier document has too are
    found first, since they make up most repeats and need no closer look.  Any
    other window of ``length`` bytes is represented by an anchor inside it.
    Only anchors that several documents share lead to passages, whose suffixes
    are sorted by ``suffix_buckets`` to find equal windows and the first
    document that has them.  Where more than ``crowd`` documents share an
    anchor, such as a common phrase between different words, its windows are
    dealt out one by one, so that no task gets all of them.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text")
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    rows = rows.join(known_lines(rows, length), "id", "left")
    shared = shared_cores(rows, length, buckets)
    # a text has fewer anchors than bytes, which bounds how many can be crowded
    crowded = crowded_cores(shared, crowd, total // crowd <= HELD_CORES)
    marked = rows.join(shared, "id").join(crowded, "id", "left")
    owners = first_owners(marked, length, buckets)
    repeats = (
        passage_places(marked, length)
        .join(owners, "passage")
        .where("owner < id")
        .groupBy("id")
        .agg(
            F.collect_list(
                F.struct("version", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("stop") + length - 1).alias("end"))
            ).alias("found")
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for part in text_slices(batches, "text", 8 << 20):
            spans = [
                merged(found, version(text), known_spans(text, lines, length))
                for text, found, lines in zip(utf8_bytes(part["text"]), part["found"], part["lines"])
            ]
            ids = pa.compute.if_else(pa.compute.equal(part["id"], NO_ID), None, part["id"])
            yield pa.RecordBatch.from_arrays([ids, part["text"], pa.array(spans, kind)], ["doc_id", "text", "repeats"])

    schema = "doc_id long, text string, repeats array<struct<start:long,end:long>>"
    return rows.join(repeats, "id", "left").mapInArrow(run, schema)


def merged(found: pa.ListScalar, own: int, known: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Join the overlapping and touching spans: ``known`` ones, and those found for this version of the text."""
    spans = list(known)
    if found.is_valid:
        values = found.values
        chosen = values.field("version").to_numpy() == own
        spans += zip(values.field("start").to_numpy()[chosen].tolist(), values.field("end").to_numpy()[chosen].tolist())
    joined: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1]["end"]:
            joined[-1]["end"] = max(end, joined[-1]["end"])
        else:
            joined.append({"start": start, "end": end})
    return joined


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 8 << 20):
            rows = []
            for doc_id, text, spans in zip(part["doc_id"].to_pylist(), utf8_bytes(part["text"]), part["repeats"].to_pylist()):
                kept, last = hashlib.sha256(), 0
                for span in spans:
                    kept.update(text[last : span["start"]])
                    last = span["end"]
                kept.update(text[last:])
                removed = sum(span["end"] - span["start"] for span in spans)
                rows.append((doc_id, len(text), removed, len(spans), kept.hexdigest()))
            kinds = [*[pa.int64()] * 4, pa.string()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return repeated_spans(read_documents(spark, source_dir)).mapInArrow(run, schema)
