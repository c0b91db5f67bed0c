"""Preparation of language-model training data: filtering, deduplication, mixing, packing, scoring and search."""
