"""Reporting aggregates built from the star schema for the dashboard."""
