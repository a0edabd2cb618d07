"""Readers and writers for raw tables, published tables, databases, snapshots and watermarks."""
