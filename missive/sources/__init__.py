"""Readers and writers for archives, tables, text lines and results."""
