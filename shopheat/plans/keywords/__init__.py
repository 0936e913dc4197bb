"""Keyword rankings and grouping of keyword variants that refer to the same topic."""
