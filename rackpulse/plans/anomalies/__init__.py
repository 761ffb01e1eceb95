"""Detection of anomalies that static thresholds miss."""
