"""Readers for the event tables, raw topic records and plain-text files."""
