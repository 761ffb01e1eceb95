"""Data sources and sinks: the Parquet archive, CSV files, topics and job outputs."""
