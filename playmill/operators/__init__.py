"""Reusable, domain-independent DataFrame operators."""
