"""Structured Streaming versions of the refresh and its running summaries."""

from funnelkit.streaming.refresh import raw_stream, stream_abandoned_checkouts, stream_event_counts, stream_funnel_summary, stream_refresh

__all__ = ["raw_stream", "stream_abandoned_checkouts"]
