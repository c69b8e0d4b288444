"""Reports on the order table. All use the stored revenue and profit rather than recomputing them."""
