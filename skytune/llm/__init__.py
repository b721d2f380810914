"""Operators that prepare training data: filtering, deduplication, scanning, tokens and search."""
