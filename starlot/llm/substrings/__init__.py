"""Exact substring deduplication using suffix arrays built by external-memory induced sorting."""
