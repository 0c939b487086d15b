"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import in_fold, read_documents, text_slices

UNKNOWN = "und"
LETTER_BITS = 17
SLICE_CHARS = 1 << 20
MAX_ROWS = 1 << (63 - 3 * LETTER_BITS)


def letter_table() -> np.ndarray:
    """For each code point, the code kept in n-grams: itself for a letter, a space otherwise.

    Letters beyond the first 2**17 code points are folded onto that range, but
    never onto the space.
    """
    table = np.full(0x110000, ord(" "), np.int64)
    letters = [c for c in range(0x110000) if chr(c).isalpha()]
    folded = np.array(letters) & ((1 << LETTER_BITS) - 1)
    table[letters] = np.where(folded == ord(" "), 1, folded)  # no letter has code 1
    return table


def gram_counts(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, n-gram, count) of the 1- to 3-grams of the lower-cased texts.

    An n-gram is its letter codes packed into one integer.  Runs of anything
    but letters count as one space, which may begin or end an n-gram.  Texts of
    more than a million characters are read in parts that begin with the last
    two characters before them, so that no n-gram is lost or counted twice.
    """
    found = []
    for row, text in enumerate(texts):
        text = f" {text.lower()} "
        for first in range(0, len(text), SLICE_CHARS):
            before = min(first, 2)
            found.append((row, text[first - before : first + SLICE_CHARS], before))
    counts = []
    group: list[tuple[int, str, int]] = []
    size = 0
    for row, part, before in [*found, (0, None, 0)]:
        if group and (part is None or size + len(part) > SLICE_CHARS):
            counts.append(count_group(group, letters))
            group, size = [], 0
        if part is not None:
            group.append((row, part, before))
            size += len(part)
    keys = np.concatenate([k for k, _ in counts]) if counts else np.zeros(0, np.int64)
    numbers = np.concatenate([n for _, n in counts]) if counts else np.zeros(0, np.int64)
    if len(counts) > 1:
        keys, place = np.unique(keys, return_inverse=True)
        numbers = np.bincount(place, numbers, len(keys)).astype(np.int64)
    return keys >> 3 * LETTER_BITS, keys & ((1 << 3 * LETTER_BITS) - 1), numbers


def count_group(group: list[tuple[int, str, int]], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the n-grams that end after the first characters of each (row, part, characters seen before)."""
    codes = letters[np.frombuffer("".join(p for _, p, _ in group).encode("utf-32-le", "replace"), np.uint32)]
    sizes = [len(p) for _, p, _ in group]
    rows = np.repeat([r for r, _, _ in group], sizes) << 3 * LETTER_BITS
    new = np.ones(len(codes), bool)
    for first, (_, _, before) in zip(np.cumsum([0, *sizes]), group):
        new[first : first + before] = False
    space = codes == ord(" ")
    keep = ~(space & np.r_[False, space[:-1]] & (rows == np.r_[-1, rows[:-1]]))
    codes, rows, space, new = codes[keep], rows[keep], space[keep], new[keep]
    pair = codes[:-1] << LETTER_BITS | codes[1:]
    triple = codes[:-2] << 2 * LETTER_BITS | pair[1:]
    same = rows[:-2] == rows[2:]
    keys = np.concatenate(
        [
            (rows | codes)[~space & new],
            (rows[1:] | pair)[(rows[1:] == rows[:-1]) & new[1:]],
            (rows[2:] | triple)[same & ~space[1:-1] & new[2:]],
        ]
    )
    return np.unique(keys, return_counts=True)


def learn_profiles(docs: DataFrame, size: int = 400) -> DataFrame:
    """(lang, gram, place): each language's ``size`` most frequent n-grams, from place 0.

    Reads ``docs(text, lang)``; rows without text or language are skipped.
    Counts cover all rows; each task sums its own before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for part in text_slices(batches, "text", 8 << 20):
            langs = part["lang"].to_pylist()
            names = sorted(set(langs))
            texts = part["text"].to_pylist()
            for name in names:
                own = [x for x, lang in zip(texts, langs) if lang == name]
                grams, numbers = [], []
                for first in range(0, len(own), MAX_ROWS):
                    _, gram, number = gram_counts(own[first : first + MAX_ROWS], letters)
                    grams.append(gram)
                    numbers.append(number)
                gram, place = np.unique(np.concatenate(grams), return_inverse=True)
                number = np.bincount(place, np.concatenate(numbers), len(gram)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(gram)), pa.array(gram), pa.array(number)], ["lang", "gram", "n"]
                )

    rows = docs.select(F.col("text").alias("text"), F.col("lang").alias("lang")).dropna()
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        rows.mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(order) - 1)
        .where(F.col("place") < size)
        .select("lang", "gram", "place")
    )


def identify(docs: DataFrame, profiles: DataFrame, size: int = 400) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs(text, ...)``, dropping the text.

    A text's ``size`` most frequent n-grams are compared with each profile: an
    n-gram costs the difference of its two places, or ``size`` if the profile
    lacks it.  The language of least total cost wins, ties going to the first
    name.  ``score`` is 1 less the winner's cost over the highest possible.
    Texts that are null or have no letter get ``und`` and score 0, as does
    every text if no profile was learned.  Input columns named like the results
    are replaced.
    """
    learned = profiles.orderBy("lang", "place").toPandas()  # languages x size rows
    names = sorted(learned["lang"].unique())
    known = np.unique(learned["gram"].to_numpy(np.int64))
    places = np.full((len(names), len(known) + 1), size, np.int64)
    for k, name in enumerate(names):
        own = learned[learned["lang"] == name]
        places[k, np.searchsorted(known, own["gram"].to_numpy(np.int64))] = own["place"]
    rest = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]

    def predict(texts: list[str], letters: np.ndarray) -> tuple[list[str], np.ndarray]:
        rows, grams, numbers = gram_counts(texts, letters)
        order = np.lexsort((grams, -numbers, rows))
        rows, grams = rows[order], grams[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        rows, grams, rank = rows[rank < size], grams[rank < size], rank[rank < size]
        at = np.searchsorted(known, grams)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != grams)] = len(known)
        cost = np.stack(
            [
                np.bincount(rows, np.where(own[at] < size, abs(own[at] - rank), size), len(texts))
                for own in places
            ]
        )
        used = np.bincount(rows, minlength=len(texts))
        best = cost.argmin(0)
        lettered = used > 0  # other texts have no n-grams
        score = np.where(lettered, 1 - cost.min(0) / np.maximum(used * size, 1), 0.0)
        return [names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for part in text_slices(batches, "text", 8 << 20):
            for first in range(0, part.num_rows, MAX_ROWS):
                own = part.slice(first, MAX_ROWS)
                texts = [x or "" for x in own["text"].to_pylist()]
                langs, score = predict(texts, letters) if names else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
                columns = [*(own[c] for c in rest), pa.array(langs, pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, [*rest, "lang_pred", "score"])

    kept = docs.select(*rest, "text")
    schema = kept.drop("text").schema.add("lang_pred", "string").add("score", "double")
    return kept.mapInArrow(run, schema)


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from learning."""
    docs = read_documents(spark, source_dir)
    held_out = in_fold(F.col("doc_id"), 5, 0)
    profiles = learn_profiles(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles)
