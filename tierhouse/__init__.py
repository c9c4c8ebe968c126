"""A layered retail warehouse on Spark that turns raw feeds into a validated star schema and reports."""

__version__ = "0.1.0"
