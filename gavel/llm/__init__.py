"""Preparation of text corpora for model training: cleaning, selection, de-duplication and packing."""
