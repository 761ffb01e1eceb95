"""Aggregation of window-level alerts into actionable events and summaries."""
