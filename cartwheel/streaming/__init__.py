"""Structured Streaming jobs that keep the clean fact, the daily rollup and sessions current."""

from cartwheel.streaming.events import (
    stream_daily_funnel_job,
    stream_event_tables,
    stream_fact_events_job,
    stream_session_summary_job,
)

__all__ = ["stream_event_tables", "stream_fact_events_job", "stream_daily_funnel_job", "stream_session_summary_job"]
