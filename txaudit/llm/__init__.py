"""Preparation of a text corpus for training language models."""
