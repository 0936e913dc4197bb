"""Auditing and updating the product and keyword catalogs using event data."""
