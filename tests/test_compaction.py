"""A store of many load files keeps its rows through rewriting, later loads and failed runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtside.plans import compaction
from courtside.sources import raw


def _rows(df):
    return sorted(map(repr, df.select(*raw.BOX_SCORES_SCHEMA.names).collect()))


def test_store_keeps_every_row(spark, odd_dir, tmp_path, monkeypatch):
    store = str(tmp_path)
    box = raw.read_box_scores(spark, odd_dir)
    early = F.col("loaded_at") < "2018-01-01"
    box.where(early).repartition(30).write.parquet(f"{store}/loads/first")

    # a run that fails its check leaves the loads in force
    with monkeypatch.context() as broken:
        calls = iter([(1,), (2,)])
        broken.setattr(compaction, "contents", lambda rows: next(calls))
        with pytest.raises(RuntimeError):
            compaction.compact(spark, store)
    assert _rows(compaction.read_store(spark, store)) == _rows(box.where(early))

    first = compaction.compact(spark, store).collect()
    assert {r.files_after for r in first} == {1} and max(r.files_before for r in first) == 30
    assert sum(r.row_count for r in first) == box.where(early).count()

    box.where(~early).repartition(5).write.parquet(f"{store}/loads/second")
    assert _rows(compaction.read_store(spark, store)) == _rows(box)  # before they are rewritten
    second = {r.season: r for r in compaction.compact(spark, store).collect()}
    assert second[2012].files_before == 1 and second[2020].files_before == 5
    assert second[2017].files_before == 6  # its own file and the new loads
    assert {r.files_after for r in second.values()} == {1}
    assert _rows(compaction.read_store(spark, store)) == _rows(box)

    files = set(tmp_path.rglob("*.parquet"))
    again = compaction.compact(spark, store).collect()
    assert set(tmp_path.rglob("*.parquet")) == files
    assert {r.files_before for r in again} == {1}
    one = compaction.read_store(spark, store, {2015})
    assert len(one.inputFiles()) == 1 and one.count() == second[2015].row_count


def test_large_seasons_get_several_files(spark, small_dir, tmp_path):
    raw.read_box_scores(spark, small_dir).repartition(4).write.parquet(f"{tmp_path}/loads")
    limit = 10_000
    for r in compaction.compact(spark, str(tmp_path), file_bytes=limit).collect():
        folder = next(tmp_path.glob(f"data/*/*={r.season}"))
        size = sum(f.stat().st_size for f in folder.glob("*.parquet"))
        assert 1 <= r.files_after <= -(-size // limit)


def test_seasons_are_rewritten_without_sorting_tasks(spark, small_dir, tmp_path, open_files):
    raw.read_box_scores(spark, small_dir).write.parquet(f"{tmp_path}/loads")
    open_files.clear()
    compaction.compact(spark, str(tmp_path))
    assert open_files[0] > 1  # the commit record that follows is not partitioned
