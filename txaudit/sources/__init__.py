"""Readers of the audit tables and of the broker feed."""
