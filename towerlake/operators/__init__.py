"""Transformations from source files to the gold layer, and utilities for handling data skew."""
