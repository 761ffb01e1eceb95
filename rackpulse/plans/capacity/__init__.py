"""Server capacity analysis: regular time series, link sizing and dashboard metrics."""
