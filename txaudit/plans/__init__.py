"""Runnable jobs: each reads the audit tables from a folder and returns one result."""
