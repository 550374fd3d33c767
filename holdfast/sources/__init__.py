"""Readers and writers for input tables, delivered files and warehouse tables."""
