"""The audit of sources and the whitening of embeddings against plain computations.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import divergence, whitening
from tests.llm import brute

DOCS = "text string, lang string, source string, n int, value string, kinds int"


def odd_documents() -> list[tuple]:
    chance = random.Random(4)
    words = ["Ka", "lo", "mir", "É", "ñe-te", "x9y", "sun", "ро", "𝔘z", "LO"]
    rows = []
    for _ in range(120):
        text = " ".join(chance.choices(words, range(1, 11), k=chance.randint(0, 40)))
        rows.append((text, chance.choice(["aa", "bb", None]), chance.choice(["s1", "s2", "é", None])))
    rows += [rows[5]] * 4 + [(None, "aa", "s1"), ("", "empty", "only"), ("1 2 !", "aa", "no terms"), ("one", "few", "s1")]
    return rows


def test_sources_against_plain_counts(spark):
    rows = odd_documents()
    docs = spark.createDataFrame([(*row, 1, "v", 2) for row in rows], DOCS).repartition(4)
    found = divergence.audit_sources(docs, limit=4, bucket_terms=3)
    assert sorted(map(tuple, found.collect())) == brute.source_audit(rows, limit=4)


def test_very_long_text_is_counted_whole(spark):
    text = "Lomir é " * 700_000 + "x" * 5_000_000
    rows = [(text, "aa", "s1"), ("lomir é lomir", "aa", "s2"), ("é lomir", "aa", "s2")]
    found = divergence.audit_sources(spark.createDataFrame([(*row, 1, "v", 2) for row in rows], DOCS))
    assert sorted(map(tuple, found.collect())) == brute.source_audit(rows)


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_shares_stay_exact_beyond_long(spark):
    n, total = 10**15 + 7, 10**16 + 9
    row = spark.range(1).select(divergence.share(F.lit(n), F.lit(total), F.lit(5))).first()
    assert row[0] == 1 + 10**9 * (n + 1) // (total + 5)


@pytest.fixture
def vectors():
    chance = np.random.default_rng(3)
    return np.floor(chance.normal(0, 20, (3000, 5)) @ chance.normal(0, 1, (5, 5))).astype(int) + whitening.OFFSET


def table(spark, vectors):
    rows = [(k, v.tolist(), 0.5, "i") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, x array<long>, whitened double, index string")


def test_whitening_against_local_eigenvectors(spark, vectors):
    vectors[:, 4] = 7  # without variance
    found = whitening.whiten(table(spark, vectors).repartition(7), 8).orderBy("vec_id").collect()
    n, sums = len(vectors), vectors.sum(0)
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    want = (vectors - sums / n) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    assert [r.vec_id for r in found] == list(range(n)) and {r.n for r in found} == {n}
    assert [r.deviation for r in found] == ((n * vectors - sums) ** 2).sum(1).tolist()
    assert np.allclose(abs(np.array([r.whitened for r in found])), abs(want), atol=1e-9)
    assert found[0].explained == pytest.approx((values[:0:-1] / values.sum()).tolist())
    assert found[0].identity_error < 1e-9


def test_deviation_beyond_long_is_null_and_the_rest_right(spark):
    far = np.array([[0], [0], [2 * 10**9], [4 * 10**9]])
    found = {r.vec_id: r for r in whitening.whiten(table(spark, far)).collect()}
    assert found[2].deviation == (8 - 6) ** 2 * 10**18 and found[3].deviation is None
    assert found[3].whitened[0] ** 2 == pytest.approx(2.5**2 / 2.75)


@pytest.mark.parametrize("rows", [[], [[4, 5]], [[4, 5]] * 3], ids=["none", "one", "equal"])
def test_rows_without_variance(spark, rows):
    found = whitening.whiten(table(spark, np.array(rows, int).reshape(-1, 2))).collect()
    assert [(r.n, r.deviation, r.whitened) for r in found] == [(len(rows), 0, [])] * len(rows)


def test_embeddings_with_nulls_are_left_out(spark):
    odd = [[0.5, -0.01], None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [0.5, 0.0]]
    rows = spark.createDataFrame(list(enumerate(odd)), "vec_id long, embedding array<float>")
    kept = {r.vec_id: r.x for r in whitening.quantised(rows).collect()}
    assert kept == {0: [1_000_032, 999_999], 5: [1_000_032, 1_000_000]}
