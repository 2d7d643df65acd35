"""Readers and writers for the landing zone, warehouse tables and shared scratch space."""
