"""Outputs: CSV tables, text-line folders written per batch, and window reports."""
