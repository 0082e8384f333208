"""Playmill: a PySpark warehouse for a game store's catalog, reviews, accounts and tags."""

__version__ = "0.2.0"
