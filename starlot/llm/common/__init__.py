"""Shared corpus utilities: array routines, word tokenization, compact sequences and Spark helpers."""
