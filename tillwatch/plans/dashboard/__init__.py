"""Metrics for the dashboard pages, computed from the served transactions."""
