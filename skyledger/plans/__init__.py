"""Idempotent jobs that write to a warehouse. Each is safe to rerun or restart after an interruption.

The ``query_`` functions here run a job on the staged feeds in a sandbox and return its output
without modifying the warehouse.
"""
