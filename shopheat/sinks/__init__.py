"""Sinks that keep output consistent when a job is stopped, restarted or rerun."""
