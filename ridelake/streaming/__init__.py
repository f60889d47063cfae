"""Structured Streaming versions of the trip loads."""

from ridelake.streaming.trips import (
    monthly_trip_counts,
    read_landing_stream,
    stream_bronze,
    stream_gold,
    stream_monthly_counts,
    stream_silver,
    start_trip_streams,
)

__all__ = [
    "monthly_trip_counts",
    "read_landing_stream",
    "stream_bronze",
    "stream_gold",
    "stream_monthly_counts",
    "stream_silver",
    "start_trip_streams",
]
