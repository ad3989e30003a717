"""Structured Streaming jobs over review records. Each takes a stream of records and returns a `StreamJob`."""
