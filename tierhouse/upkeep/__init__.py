"""Maintenance jobs for a loaded warehouse: repair, data erasure, compaction and export."""
