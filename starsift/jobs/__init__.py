"""Batch jobs. Each takes its inputs and paths, writes its outputs and reports a run summary."""
