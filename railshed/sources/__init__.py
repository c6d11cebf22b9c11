"""Readers for input tables and delivered files, and idempotent writers for results."""
