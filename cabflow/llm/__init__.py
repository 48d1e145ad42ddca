"""Preparation of text corpora for training language models: deduplication, filtering, tokenizing, packing and vector search."""
