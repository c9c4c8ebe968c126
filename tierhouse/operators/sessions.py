"""Sessionization of timestamped events by inactivity gap.

Two events in the same gap-length time bucket always share a session. A hot key's events can
therefore be pre-aggregated to one span per bucket, and only those spans need an ordered scan: 48 a
day for a 30-minute gap, regardless of the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.dates import time_bucket, minutes_interval
from tierhouse.operators.joins import lookup
from tierhouse.operators.skew import compute_key_histogram
from tierhouse.sources.scratch import materialize

_PERIOD = "_period"


def _number_sessions(
    df: DataFrame, key: str, start: str, end: str, gap_minutes: int
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(start)
    previous_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = F.when(
        F.col(start) - previous_end <= minutes_interval(gap_minutes), 0
    ).otherwise(1)
    flagged = df.withColumn("session_no", is_new_session)
    return flagged.withColumn(
        "session_no", F.sum("session_no").over(window).cast("int")
    )


def period_spans(
    events: DataFrame,
    key: str,
    time: str,
    gap_minutes: int,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate events to one span (``started_at``, ``ended_at``) per key and gap-length bucket."""
    return events.groupBy(key, time_bucket(time, gap_minutes).alias(_PERIOD)).agg(
        F.min(time).alias("started_at"), F.max(time).alias("ended_at"), *measures
    )


def merge_spans(
    spans: DataFrame, key: str, gap_minutes: int, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's spans that overlap or are at most the gap apart, summing ``sum_columns``."""
    return (
        _number_sessions(spans, key, "started_at", "ended_at", gap_minutes)
        .groupBy(key, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .drop("session_no")
    )


def with_sessions(
    events: DataFrame, key: str, time: str, gap_minutes: int
) -> DataFrame:
    """Add ``session_no`` to each event, starting at 1 per key. Key and time must not be null."""
    histogram = compute_key_histogram(events, [key])
    if not histogram.crowded:
        return _number_sessions(events, key, time, time, gap_minutes)

    regular_df, skewed_df = histogram.split(events)
    spans = period_spans(skewed_df, key, time, gap_minutes)
    numbered_spans = _number_sessions(spans, key, "started_at", "ended_at", gap_minutes)
    skewed_sessions = lookup(
        skewed_df.withColumn(_PERIOD, time_bucket(time, gap_minutes)),
        materialize(numbered_spans.select(key, _PERIOD, "session_no")),
        [key, _PERIOD],
    )
    regular_sessions = _number_sessions(regular_df, key, time, time, gap_minutes)
    return regular_sessions.unionByName(skewed_sessions.drop(_PERIOD))
