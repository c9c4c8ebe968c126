"""Example queries that each demonstrate one building block, as functions of (spark, data_dir)."""
