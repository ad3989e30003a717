"""Training data preparation for language models: text filtering, deduplication, mixing, formatting and encoding."""
