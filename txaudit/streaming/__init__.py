"""Structured Streaming pipelines: feed to Bronze to Silver to Gold."""
