"""Ingestion of source batches into typed, current and history tables."""
