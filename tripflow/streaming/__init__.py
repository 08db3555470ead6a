"""Incremental loading of trip files as they are delivered."""

from tripflow.streaming.deliveries import announce, load_new_deliveries, stream_window_counts

__all__ = ["announce", "load_new_deliveries", "stream_window_counts"]
