"""Data quality checks for missing, duplicate, malformed and late data between the servers and the reports."""
