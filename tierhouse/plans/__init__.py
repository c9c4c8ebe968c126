"""Warehouse load pipelines: files to bronze, bronze to the silver star schema, silver to gold."""
