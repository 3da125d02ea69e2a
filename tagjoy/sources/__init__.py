"""Inputs: stored tables, landed files read as streams, and raw JSON lines."""
