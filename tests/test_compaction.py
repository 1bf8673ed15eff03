"""Merging streamed batches keeps every row readable, exactly once, at any moment."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from panelkit.streaming.compaction import StreamedTable


@pytest.fixture
def table(spark, tmp_path):
    return StreamedTable(spark, str(tmp_path / "batches"), str(tmp_path / "merged"))


def add_batch(table: StreamedTable, number: int, rows: int = 300) -> None:
    """A made-up batch over three years, with a repeated row, in several small files per year."""
    years = table.spark.range(rows).selectExpr(f"{number} * 1000 + id AS id", "sha(string(id)) AS text", "cast(2000 + id % 3 AS int) AS year")
    years.union(years.limit(1)).repartition(4).write.partitionBy("year").parquet(f"{table.batches_path}/batch_id={number}")


def ids(df) -> list:
    return sorted(r["id"] for r in df.select("id").collect())


def file_sizes(table: StreamedTable) -> dict[str, list[int]]:
    sizes = defaultdict(list)
    for path in table.merged.read().inputFiles():
        path = path.removeprefix("file://")
        sizes[path.split("year=")[1].split("/")[0]].append(os.path.getsize(path))
    return sizes


@pytest.mark.parametrize("file_bytes", [128 << 20, 12_000])
def test_rows_stay_and_files_grow(table, file_bytes):
    everything = []
    for number in range(4):
        add_batch(table, number)
        if number % 2:
            opened, everything = table.read(), ids(table.read())
            assert table.compact(file_bytes) == 3
            assert ids(opened) == ids(table.read()) == everything and len(everything) == 301 * (number + 1)
            sizes = file_sizes(table)
            assert all(sum(sorted(found)[:2]) > file_bytes for found in sizes.values() if len(found) > 1)
    before = table.merged.read().inputFiles()
    assert table.compact(file_bytes) == 0 and table.merged.read().inputFiles() == before
    add_batch(table, 4, rows=1)  # touches one year only
    assert table.compact(file_bytes) == 1
    kept = set(before) & set(table.merged.read().inputFiles())
    assert {path.split("year=")[1][:4] for path in kept} >= {"2001", "2002"}


def test_a_stop_leaves_the_table_whole(table, monkeypatch):
    add_batch(table, 0)
    add_batch(table, 1)
    os.remove(f"{table.batches_path}/batch_id=1/_SUCCESS")  # as while the stream still writes it
    before = ids(table.read())

    def stop(*_):
        raise InterruptedError("stopped")

    monkeypatch.setattr(table.merged, "switch", stop)
    with pytest.raises(InterruptedError):
        table.compact()
    monkeypatch.undo()
    assert ids(table.read()) == before
    table.compact()
    assert ids(table.read()) == before and table.merged.state()["notes"] == {"merged_until": 0}
