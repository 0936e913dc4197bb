"""Serving layer for dashboards: published hot lists and up-to-date totals."""
