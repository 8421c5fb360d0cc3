"""Starlot builds and maintains a car-sales warehouse (bronze, silver, gold star schema) on PySpark."""

__version__ = "0.1.0"
