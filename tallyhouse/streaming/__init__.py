"""Structured Streaming versions of the load pipeline and its monitors."""
