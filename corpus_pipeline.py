"""Turn a raw document table into packed training sequences.

Each stage takes what the one before it kept: poor documents go, one document
of each group of near-duplicates stays, documents with benchmark passages go,
secrets are replaced, and the rest is packed.

Odd rows are rows like others: a null text counts as an empty one, a null
doc_id stands for itself, repeated rows are copies of one document, and an empty
table gives no sequences.  Other columns pass through all stages but the last,
whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm import decontamination, packing, quality, secrets, simhash
from courtside.llm.tables import read_documents
from courtside.session import scratch_path


def beside_text(docs: DataFrame) -> DataFrame:
    """Text and, as one column, all others, so that no operator's new column can meet one of theirs."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("document"), "text")


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*("text" if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.learned_from(docs, spark, source_dir)
    return restored(quality.score_quality(beside_text(docs), model).where("predicted = 1"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates; rows with one id and text are one document."""
    key = F.struct("doc_id", F.xxhash64("text").alias("version"))
    found = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    own = beside_text(docs).withColumn("key", F.struct("document.doc_id", F.xxhash64("text").alias("version")))
    copies = Window.partitionBy("key").orderBy("key")
    single = own.withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    return restored(single.join(first, "key", "left_semi"), docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = decontamination.find_contamination(beside_text(docs), benchmark)
    return restored(found.where(F.size("hits") == 0), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts, and bring the lengths in line."""
    clean = secrets.redact_secrets(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.pack_documents(docs, packing.default_rank_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; each result is written and read again."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
