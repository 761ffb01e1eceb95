"""Evaluate and tune alert thresholds against historical data."""
