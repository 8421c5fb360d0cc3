"""Data sources and sinks: folders, catalog tables, CSV files and databases."""
