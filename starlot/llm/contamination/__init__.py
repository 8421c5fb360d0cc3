"""Benchmark decontamination by Wu-Manber multi-pattern search."""
