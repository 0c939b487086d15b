"""Merging delivery batches into a current table.

The current table holds one row per key: the delivery with the greatest
loaded_at.  It is stored as Parquet partitioned by a column derived from the
key alone (a key never changes partition), and a batch rewrites only the
partitions its keys fall in, using dynamic partition overwrite.  A merge is
idempotent: merging the same batch again, or re-running a batch after a
stop, leaves the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.operators.deliveries import latest_per_key
from courtside.session import unsorted_writes


def _fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders right under ``path`` whose write has ended, by name."""
    hpath, fs = _fs(spark, f"{path}/*/_SUCCESS")
    return sorted(found.getPath().getParent().toString() for found in fs.globStatus(hpath) or [])


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file or folder, 0 if there is none."""
    hpath, fs = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0


def replace_partitions(rows: DataFrame, target_path: str, partition_col: str) -> None:
    """Overwrite the partitions that ``rows`` fall in; the others stay."""
    with unsorted_writes(rows.sparkSession):
        (
            # clustered, so that each partition gets one file rather than one per shuffle partition
            rows.repartition(partition_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(target_path)
        )


def merge_latest(
    spark: SparkSession,
    batch: DataFrame,
    target_path: str,
    keys: Sequence[str],
    partition_col: str,
    partition_expr: Column,
    order_col: str = "loaded_at",
) -> DataFrame:
    """Merge ``batch`` into the current table at ``target_path``.

    Returns the current rows of the partitions that the batch touches, to be
    used before the next merge.  Only these partitions are read and rewritten.

    The merged rows are first written whole to a folder beside the partitions,
    then put in place.  If a run stops while it replaces partitions, that
    folder is still marked complete, and the next merge starts by putting its
    rows in place again, so no older row is lost.
    """
    columns = batch.columns
    incoming = latest_per_key(batch, keys, order_col).withColumn(partition_col, partition_expr)

    def read(path: str) -> DataFrame:
        # with its schema known, a folder that a stopped first write left empty reads as no rows
        return spark.read.schema(incoming.schema).parquet(path)

    if not path_exists(spark, target_path):
        replace_partitions(incoming, target_path, partition_col)
        return read(target_path)
    merged_path = f"{target_path}/_merging/rows"
    complete = f"{merged_path}/_SUCCESS"
    if path_exists(spark, complete):
        replace_partitions(read(merged_path), target_path, partition_col)
    touched = incoming.select(partition_col).distinct()
    # the partition values of one batch are few: the game blocks it covers
    existing = read(target_path).join(F.broadcast(touched), partition_col, "left_semi")
    merged = latest_per_key(existing.select(*columns, partition_col).unionByName(incoming), keys, order_col)
    merged.write.mode("overwrite").parquet(merged_path)
    merged = read(merged_path)
    replace_partitions(merged, target_path, partition_col)
    marker, fs = _fs(spark, complete)
    fs.delete(marker, False)
    return merged


def read_current(spark: SparkSession, target_path: str, schema: StructType) -> DataFrame:
    """The current table without its storage partition column; empty if nothing was written yet."""
    if not path_exists(spark, target_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target_path).select(*schema.fieldNames())
