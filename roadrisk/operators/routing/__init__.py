"""Batch route planning, measurement and comparison for tables of trips."""
