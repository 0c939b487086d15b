"""Rewriting a stored feed of many small load files into few files per season.

A store is a folder whose ``loads`` hold the delivery files as they came.  A
run writes the seasons of new loads anew, together with what is stored of them,
and checks that no row was lost or added.  Only then does one commit record
name the new files and the loads they replace.  A run that stops earlier
leaves files that no record names.  Replaced files stay for readers that began
before; their owner may expire them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.functions.expressions import start_year_of_game
from courtside.plans.nightly import STORED_SEASON, State
from courtside.session import unsorted_writes, use_utc

STORED = "box_scores"
FILE_BYTES = 128 << 20


def load_files(spark: SparkSession, store: str, state: State) -> tuple[list[str], StructType]:
    """Load files that no commit has taken in yet, and the feed's schema."""
    loads = spark.read.option("recursiveFileLookup", "true").parquet(f"{store}/loads")
    return sorted(f for f in loads.inputFiles() if (f, None) not in state.record), loads.schema


def read_store(spark: SparkSession, store: str, seasons: set[int] | None = None) -> DataFrame:
    """Every delivery of a store, or those of some seasons: their own files and loads not yet rewritten."""
    state = State(spark, store)
    fresh, schema = load_files(spark, store, state)
    rows = state.read(STORED, schema, seasons)
    if fresh:
        new = spark.read.schema(schema).parquet(*fresh)
        rows = rows.unionByName(new if seasons is None else new.where(start_year_of_game("gameId").isin(*seasons)))
    return rows


def contents(rows: DataFrame) -> tuple:
    """Number of rows and a sum over hashes of them, nulls by their column, whatever the order."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns], *[F.col(f"`{c}`").isNull() for c in rows.columns])
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first())


def files_of_seasons(rows: DataFrame) -> DataFrame:
    """(season, row_count, files, bytes) of rows read from files; a file's size is shared out by rows."""
    per_file = rows.groupBy(start_year_of_game("gameId").alias("season"), F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("n"), F.max("_metadata.file_size").alias("size")
    )
    share = F.col("size") * F.col("n") / F.sum("n").over(Window.partitionBy("file"))  # a row for each season in it
    return per_file.withColumn("share", share).groupBy("season").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("share").alias("bytes")
    )


def compact(spark: SparkSession, store: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the seasons that new loads bring rows of; (season, row_count, files_before, files_after) of all.

    A season gets at most one file for each started ``file_bytes``.  Without
    new loads nothing is written.
    """
    use_utc(spark)
    state = State(spark, store)
    fresh, schema = load_files(spark, store, state)
    before: dict[int, int] = {}
    if fresh:
        new = spark.read.schema(schema).parquet(*fresh)
        found = {r.season: r for r in files_of_seasons(new).collect()}  # a league has a few dozen seasons
        sources = [new]
        if stored := {s for part, s in state.record if part == STORED and s in found}:
            sources.append(state.read(STORED, schema, stored))
        kept = {r.season: r for r in files_of_seasons(sources[1]).collect()} if stored else {}
        parts = {}
        for season, r in found.items():
            old = kept.get(season)
            before[season] = r.files + (old.files if old else 0)
            # small files take more room than large ones for the same rows, up to twice as much
            parts[season] = max(1, int((r.bytes + (old.bytes if old else 0)) // (2 * file_bytes)))
        season = start_year_of_game("gameId")
        number = F.create_map(*[F.lit(v) for pair in parts.items() for v in pair])[season]
        # dealt by place in the old files, so that repeated deliveries spread as well
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        dealt = [s.select("*", season.alias(STORED_SEASON), F.pmod(place, number).alias("_part")) for s in sources]
        rows = dealt[0] if len(dealt) == 1 else dealt[0].unionByName(dealt[1])
        path = state.new_path(STORED)
        with unsorted_writes(spark):  # a task may write a whole file of file_bytes
            rows.repartition(STORED_SEASON, "_part").drop("_part").write.partitionBy(STORED_SEASON).parquet(path)
        source = sources[0] if len(sources) == 1 else sources[0].unionByName(sources[1])
        changes = {(STORED, s): f"{path}/{STORED_SEASON}={s}" for s in parts}
        written = spark.read.schema(schema).parquet(*changes.values())
        if contents(source) != contents(written):
            raise RuntimeError(f"the rewritten seasons in {path} differ from the stored rows; the store is unchanged")
        state.commit(changes | {(f, None): f for f in fresh})
    now = files_of_seasons(state.read(STORED, schema))
    rewritten = spark.createDataFrame(list(before.items()), "season int, files_before long")
    return now.join(F.broadcast(rewritten), "season", "left").select(
        "season", "row_count", F.coalesce("files_before", "files").alias("files_before"), F.col("files").alias("files_after")
    )
