"""Spark jobs that turn long-format hospital records into analysis-ready patient tables."""

__version__ = "0.1.0"
