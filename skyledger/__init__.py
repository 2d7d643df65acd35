"""Skyledger: a data warehouse for airline on-time performance and airport weather, built and queried with Spark."""

__version__ = "0.1.0"
