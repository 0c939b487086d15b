"""Parquet output of the processed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    compression: str = "snappy",
) -> str:
    """Overwrite ``path`` with ``df`` as Parquet and return the path.

    Executors write their partitions directly; nothing passes through the
    driver.  A rerun replaces the whole output, so a run stopped part way is
    repaired by running again.
    """
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str, **kwargs) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table as a new DataFrame."""
    write_parquet(df, path, **kwargs)
    return spark.read.parquet(path)
