"""Data sources and sinks: input folders, output stores, the catalog and scratch storage."""
