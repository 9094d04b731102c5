"""Streaming upserts and incremental daily totals."""
