"""Load, validate, summarise and model incident records with Spark."""

__version__ = "0.1.0"
