"""Reusable DataFrame transformations for the load pipeline and reports."""
