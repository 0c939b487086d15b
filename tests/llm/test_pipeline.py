"""The corpus pipeline and every report on tables with odd rows.

All texts are made up for the tests, the credential included.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.llm import (
    language,
    quality,
    secrets,
    simhash,
)

# The columns after source are named like columns that the operators add.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, document string, score string, "
    "predicted int, hits int, items string, secrets string, key int, copy int, component_id int"
)
PASSAGE = "which of the twelve lanterns burned longest after the harbour bell had rung"


def prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    known = ["".join(chance.choices("aeioulmnrst", k=chance.randint(2, 9))) for _ in range(400)]
    sentences = (" ".join(chance.choices(known, k=12)).capitalize() + "." for _ in range(words // 12))
    return " ".join(sentences)


def write_tables(spark, folder: str, rows: list[tuple], labels: list[tuple]) -> str:
    docs = [(i, t, lang, "made up", None if t is None else len(t), "d", "s", 1, 2, "i", "x", 3, 4, 5) for i, t, lang in rows]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [(1, PASSAGE), (2, None), (None, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    good = [(k, prose(k, 240), "aa") for k in range(40)]
    junk = [(100 + k, "$$ 99 !! ## " * (20 + k), "aa") for k in range(40)]
    other = [
        (200, good[3][1], "aa"),
        (201, f"{prose(201, 120)} {PASSAGE} {prose(202, 120)}", None),
        (202, f"{prose(203, 240)} password = hunter2hunter2 {prose(204, 60)}", "bb"),
        (203, prose(205, 30_000), "aa"),
        (203, prose(205, 30_000), "aa"),
        (None, prose(206, 240), None),
        (None, None, None),
        (204, None, "aa"),
        (205, "", "aa"),
    ]
    labels = [*((i, 1, 0) for i, _, _ in good), *((i, 0, None) for i, _, _ in junk), (None, None, None)]
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")), [*good, *junk, *other], labels)


def ids(df) -> list[int | None]:
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_each_stage_takes_out_what_it_is_for(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    good = corpus_pipeline.keep_good_quality(spark, docs, source)
    assert good.schema == docs.schema
    assert {*range(40), 200, 201, 202, 203} <= set(ids(good)) and not set(ids(good)) & set(range(100, 140))

    single = corpus_pipeline.keep_one_of_each(spark, good, source)
    assert single.schema == docs.schema
    assert [i for i in ids(single) if i is not None and i < 204] == [*range(40), 201, 202, 203]

    clean = corpus_pipeline.drop_benchmark_passages(spark, single, source)
    assert clean.schema == docs.schema
    assert set(ids(single)) - set(ids(clean)) == {201}

    redacted = corpus_pipeline.redact_secrets(spark, clean, source)
    assert redacted.schema == docs.schema and ids(redacted) == ids(clean)
    text = redacted.where("doc_id = 202").first()
    assert "hunter2" not in text.text and text.n_chars == len(text.text)


def test_all_stages_end_in_packed_sequences(spark, source):
    pieces = corpus_pipeline.run(spark, source)
    assert {*range(40), 202, 203} <= set(ids(pieces)) and not {*range(100, 140), 200, 201} & set(ids(pieces))
    used = pieces.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("used != end or used > 1024").isEmpty()
