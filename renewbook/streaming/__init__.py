"""Structured Streaming versions of the book: totals kept current as rows arrive."""
