"""File-based delivery streams.

Feeds land as Parquet files in a folder; a stream picks up new files in
arrival order, a bounded amount per micro-batch, with the declared schema of
the feed (a stream never infers a schema).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtside.sources import raw

BYTES_PER_TRIGGER = 64 << 30  # enough work for a large cluster in each micro-batch


def delivery_stream(
    spark: SparkSession, landing_dir: str, table: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """New files of ``<table>.parquet`` or ``<table>-*.parquet`` under ``landing_dir``.

    Each of these is a file, or a folder of part files.  A micro-batch takes
    files up to ``bytes_per_trigger``, one at least.
    """
    return (
        spark.readStream.schema(raw.DECLARED[table])
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(f"{landing_dir.rstrip('/')}/{table}*.parquet")
    )


def run_until_drained(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process every file available now, one micro-batch at a time, then stop.

    Progress is kept in ``checkpoint``: a later run resumes after the last
    committed batch, and a batch that failed part way is replayed with the
    same id, which the idempotent handlers absorb.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
