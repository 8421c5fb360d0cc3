"""Structured Streaming jobs.

Each job is a function that returns a writer with its sink and checkpoint set. The caller picks the
trigger: `inbox.drain` to process the available data and stop, or `inbox.run_streams` to keep
running. No job sets an event-time watermark, because late-arriving rows must not be dropped.
"""
