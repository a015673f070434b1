"""Structured Streaming load of arriving drop files, restart-safe, with
running totals."""
