"""Preparation of text corpora: extraction, deduplication, filtering, mixing and sharding."""
