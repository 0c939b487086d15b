"""The join on word shingles against comparing every two texts; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from courtside.llm import jaccard
from tests.llm import brute

DOCS = "doc_id long, text string, id string, n int, hub int"


def linked(rows, width, percent):
    """(doc_id, set size, smallest id reachable) by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = brute.WORD.findall(brute.lower(text))
        size = min(width, len(words))
        sets.append({tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set())
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    ids = {}
    for k, (doc_id, _) in enumerate(rows):
        ids.setdefault(find(k), []).append(doc_id)
    named = {k: min((i for i in found if i is not None), default=None) for k, found in ids.items()}
    return sorted([(doc_id, len(sets[k]), named[find(k)]) for k, (doc_id, _) in enumerate(rows)], key=str)


def texts(chance: random.Random) -> list[str | None]:
    words = ["".join(chance.choices("abcdeé", k=3)) for _ in range(300)]
    found: list[str | None] = [None, "", " \t\n", "one", "One", "two words", "two  WORDS", "a a a a a a a a"]
    common = chance.choices(words, k=30)
    for length in (12, 60, 400):
        base = chance.choices(words, k=length)
        for changes in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(changes):
                copy[chance.randrange(length)] = chance.choice(words)
            found.append(" ".join(copy))
        found.append(" ".join([*chance.choices(words, k=length), *common]))
    chain = chance.choices(words, k=120)
    return found + [" ".join(chain[5 * k : 5 * k + 80]) for k in range(8)]


@pytest.mark.parametrize("blocks", [(2048, 1 << 22), (3, 200)], ids=["whole groups", "blocks"])
def test_against_all_pairs(spark, blocks):
    rows = [(7 * k % 43, text) for k, text in enumerate(texts(random.Random(8)))] + [(None, "one"), (99, "one")]
    docs = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], DOCS).repartition(5)
    found = jaccard.similar_documents(docs, 4, 85, common_limit=50, block_sets=blocks[0], block_shingles=blocks[1])
    assert sorted(map(tuple, found.collect()), key=str) == linked(rows, 4, 85)


def test_no_documents(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_long_texts_are_read_whole():
    words = [b"w%d" % (k % 900_000) for k in range(1_200_000)]
    found = jaccard.shingle_set(b"  ".join(words), 4, jaccard.WordHashes())
    assert len(found) == 900_000
    assert np.isin(jaccard.shingle_set(b" ".join(words[-9:]), 4, jaccard.WordHashes()), found).all()
