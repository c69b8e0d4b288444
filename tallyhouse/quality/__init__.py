"""Data quality reports on source files, load history and anomalies in the orders table."""
