"""Readers and writers for tables with explicit schemas, logger CSV files and shared storage."""
