"""Predictive jobs that train on historical data, evaluate on a later period and write a report."""
