"""Readers for the archive, topics, event log, catalogs and stored results."""
