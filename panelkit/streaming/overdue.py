"""Alerts, as a stream, for published releases of which no file has landed in time.

Publications and landings arrive as events of one stream. Spark keeps a small state for each release and a
timer that goes off once event time has passed the release's due time. An alert is thus given while the
stream runs, once only, and a stopped stream goes on where its checkpoint left it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

EPOCH = dt.datetime(1970, 1, 1)
HOURS_TO_LAND = 24
STATE = "published long, landed long, settled boolean"


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH), F.col(time))


def _time(micros: str) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(micros), F.lit(EPOCH))


def overdue_releases(releases: DataFrame, files: DataFrame, hours: int = HOURS_TO_LAND, lag: str = "0 seconds") -> DataFrame:
    """Releases without a file that landed by ``hours`` after publication: ``release_id``, ``published_at``, ``due_at``.

    One file in time is enough, also one that landed before the publication; a later one does not take an
    alert back. Files of unknown releases raise no alert, but show how late it is. The two streams should
    keep pace with each other: ``lag`` is how far one may fall behind.
    """
    allowed = hours * 3_600_000_000

    def events(stream: DataFrame, time: str, is_release: bool) -> DataFrame:
        return stream.select("release_id", _micros(time).alias("micros"), F.lit(is_release).alias("is_release"))

    both = events(releases, "published_at", True).union(events(files, "landed_at", False))
    timed = both.withColumn("event_time", F.timestamp_micros("micros")).withWatermark("event_time", lag)

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        published, landed, settled = state.get if state.exists else (None, None, False)
        if not state.hasTimedOut:
            for batch in batches:
                for micros, is_release in zip(batch["micros"], batch["is_release"]):
                    if is_release:
                        published = int(micros) if published is None else published
                    else:
                        landed = int(micros) if landed is None else min(landed, int(micros))
        if published is not None and not settled:
            due = published + allowed
            if landed is not None and landed <= due:
                settled = True
            elif state.hasTimedOut or due < state.getCurrentWatermarkMs() * 1000:
                settled = True
                yield pd.DataFrame({"release_id": [key[0]], "published": [published], "due": [due]})
            else:
                state.setTimeoutTimestamp(due // 1000 + 1)
        state.update((published, landed, settled))

    alerts = timed.groupBy("release_id").applyInPandasWithState(
        follow, "release_id long, published long, due long", STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return alerts.select("release_id", _time("published").alias("published_at"), _time("due").alias("due_at"))


def start_overdue_alerts(
    releases: DataFrame, files: DataFrame, alerts_path: str, checkpoint: str, available_now: bool = False, hours: int = HOURS_TO_LAND
) -> StreamingQuery:
    """Write the alerts to a table as they are given; its file log keeps repeated batches from showing twice."""
    writer = overdue_releases(releases, files, hours).writeStream.outputMode("append").format("parquet")
    writer = writer.option("path", alerts_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
