"""Reusable DataFrame transformations, designed to handle data skew from a single high-volume server."""
