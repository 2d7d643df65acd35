"""Delay and cancellation models, fitted with Spark ML or from distributed aggregates."""
