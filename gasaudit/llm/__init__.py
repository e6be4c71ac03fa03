"""Preparing text for training language models: deduplication, filters, scores and mixing."""
