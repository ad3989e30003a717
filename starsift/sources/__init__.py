"""Readers and writers: JSON lines, record streams, CSV, keyed tables, word lists and receivers."""
