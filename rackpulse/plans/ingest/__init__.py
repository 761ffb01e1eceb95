"""Ingestion: publishing the source file and loading raw text into typed tables."""
