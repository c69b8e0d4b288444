"""Multi-step jobs that write to a store or an export directory."""
