"""Data quality: the pass/fail report, violation listings, feed profiling and reconciliation."""
