"""Metrics for dashboards, capacity planning and maintenance, computed from the silver layer."""
