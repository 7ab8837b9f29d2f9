"""Preparing text corpora for language-model training: de-duplication, quality, tokens and packing."""
