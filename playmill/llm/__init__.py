"""Text preprocessing for language-model training: filtering, deduplication, scoring, formatting and storage.

Nothing else in Playmill depends on this package. Operators take DataFrames, and ``queries`` applies each to a
directory of tables.
"""
