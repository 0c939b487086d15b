"""Shared helpers: the corpus tables, hold-out folds and lineage cuts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import checkpoint_root


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def in_fold(id_column: Column, folds: int, remainder: int) -> Column:
    """True where crc32 of the id as text leaves ``remainder``; a null id counts as empty text."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit(""))) % folds == remainder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` under the shared checkpoint folder, so lost executors cost no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch[column]).fill_null(0).to_pylist()
        first, held = 0, 0
        for row, size in enumerate(sizes):
            if held + size > max_bytes and row > first:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += size
        if first < len(sizes):
            yield batch.slice(first)


def utf8_bytes(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes, nulls as empty."""
    return [x or b"" for x in column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]
