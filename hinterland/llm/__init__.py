"""Preparation of text corpora for training: cleaning, duplicates, mixing, tokens and search."""
