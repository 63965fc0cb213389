"""Sinks: text archives, headerless CSV tables, relational tables,
key-value upserts and a buffered, restartable sink."""
