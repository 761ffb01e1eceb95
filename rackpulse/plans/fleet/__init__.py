"""Cross-server analysis: correlated workloads, shared attacks and flood origins."""
