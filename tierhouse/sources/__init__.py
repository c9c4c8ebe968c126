"""Readers and writers for source files, warehouse tables and scratch storage."""
