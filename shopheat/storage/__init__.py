"""Utilities for small files and scratch tables on the cluster's shared file system."""
