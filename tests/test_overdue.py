"""Overdue alerts by hand-made publications and landings, with the stream stopped and restarted in between."""

from __future__ import annotations

from datetime import datetime, timedelta

from panelkit.streaming.overdue import start_overdue_alerts

DAY = datetime(2024, 5, 1)


def test_alerts_come_in_time_and_once(spark, tmp_path):
    releases, files = tmp_path / "releases", tmp_path / "files"
    schemas = {releases: "release_id long, published_at timestamp_ntz", files: "release_id long, landed_at timestamp_ntz"}

    def run(published: dict[int, float], landed: list[tuple[int, float]]) -> set[tuple]:
        """Alerts after the stream has seen further events, given in hours."""
        for folder, rows in ((releases, published.items()), (files, landed)):
            events = [(release, DAY + timedelta(hours=hour)) for release, hour in rows]
            spark.createDataFrame(events, schemas[folder]).write.mode("append").parquet(str(folder))
        streams = (spark.readStream.schema(schema).parquet(str(folder)) for folder, schema in schemas.items())
        query = start_overdue_alerts(*streams, str(tmp_path / "alerts"), str(tmp_path / "checkpoint"), available_now=True)
        query.awaitTermination()
        assert query.exception() is None
        return sorted((r.release_id, (r.due_at - DAY) / timedelta(hours=1)) for r in spark.read.parquet(str(tmp_path / "alerts")).collect())

    # 1 lands in time, 2 exactly when due, 3 not at all, 4 landed before it was published.
    assert run({1: 0, 2: 1, 3: 2}, [(1, 5), (2, 25), (4, 20), (9, 25)]) == []
    assert run({4: 26}, [(1, 26.5)]) == [(3, 26.0)]
    # A late file does not take the alert back; a file of an unknown release shows that time has passed.
    assert run({5: 30, 6: 31}, [(3, 40), (6, 60), (77, 55)]) == [(3, 26.0), (5, 54.0), (6, 55.0)]
    assert run({7: 100}, [(5, 101)]) == [(3, 26.0), (5, 54.0), (6, 55.0)]
