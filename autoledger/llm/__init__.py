"""Operators for preparing text corpora: cleaning, deduplication, mixing, encoding, search and extraction."""
