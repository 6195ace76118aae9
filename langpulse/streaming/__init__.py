"""Incremental per-day counts over raw tables that arrive as files."""
