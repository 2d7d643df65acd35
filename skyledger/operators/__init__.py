"""Reusable DataFrame transformations shared by the load jobs, streams and reports."""
