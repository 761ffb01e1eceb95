"""Machine learning models trained on metrics and incident reports."""
