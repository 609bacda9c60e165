"""Incremental loading of corpus deliveries, and of what builds on them, with Structured Streaming."""

from impactlens.streaming.deliveries import load_deliveries
from impactlens.streaming.history import refresh_histories

__all__ = ["load_deliveries", "refresh_histories"]
