"""Readers and writers for input files, databases, warehouse tables and scratch storage."""
