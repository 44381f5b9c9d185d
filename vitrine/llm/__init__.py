"""Preparing text corpora for language-model training: sharding, deduplication, quality, mixing, packing, search."""
