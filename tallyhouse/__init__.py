"""Retail order analytics on Spark: ingest source files, maintain the order table and report on it."""

__version__ = "0.1.0"
