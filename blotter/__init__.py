"""Blotter: clean, store and analyse police incident records with PySpark."""

__version__ = "0.1.0"
