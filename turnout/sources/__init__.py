"""Readers and writers: source schemas, CSV files and incrementally loaded tables."""
