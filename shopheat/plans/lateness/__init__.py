"""Reconstruct a watermarked stream's accepted events, drops and output from recorded arrivals."""
