"""Corpus preparation for LLM training: cleaning, deduplication, tokenisation and sharding.

Nothing else in tabletrace depends on this package.
"""
