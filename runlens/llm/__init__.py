"""Preparing text corpora for language-model training: counting, cleaning, de-duplicating, mixing and sharding."""
