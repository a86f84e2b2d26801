"""Validation, statistics, listings and exports for readings posted by farm devices."""
