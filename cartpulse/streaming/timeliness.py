"""Validates event times against broker timestamps and applies the watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from cartpulse.functions.times import HOUR, MINUTE, seconds_between

# Maximum allowed difference between a message's event time and its broker timestamp.
TOLERANCE_SECONDS = HOUR

# Default for how far reads of one topic partition may lag behind another.
DRIFT_SECONDS = 10 * MINUTE


def delay_seconds() -> Column:
    """Return the delay from event time to broker time, or null if the event time is missing."""
    return seconds_between("event_time", "broker_time")


def is_timely() -> Column:
    """Return whether a message has an event time within the tolerance of its ``broker_time``."""
    return coalesce(F.abs(delay_seconds()) <= TOLERANCE_SECONDS, lit(False))


def filter_timely_with_watermark(
    events: DataFrame, drift_seconds: int = DRIFT_SECONDS
) -> DataFrame:
    """Filter to timely events and set a watermark delay long enough to retain all of them.

    In broker order, the latest event is at most one tolerance ahead of the broker clock and the
    next is at most one behind. Whether a message is counted is therefore independent of batch
    boundaries, and client clock skew cannot close windows early. The run fails if a partition lags
    so far beyond ``drift_seconds`` that a message misses its window.
    """
    watermark_delay = 2 * TOLERANCE_SECONDS + drift_seconds
    return events.where(is_timely()).withWatermark(
        "event_time", f"{watermark_delay} seconds"
    )
