"""Compaction, history loads, repairs and rollups for stored metrics."""
