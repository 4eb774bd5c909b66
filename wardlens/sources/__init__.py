"""Readers and writers for hospital tables."""
