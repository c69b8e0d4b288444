"""Models trained on the orders table: forecasting, scoring, clustering and matching."""
