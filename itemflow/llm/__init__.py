"""Preparation of training text: counting, filtering, deduplicating, formatting and mixing corpora."""
