"""Batch analysis of the event log, with per-stage timings."""
