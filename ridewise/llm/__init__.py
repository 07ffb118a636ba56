"""Preparation of text corpora for language-model training: cleaning, search, dedup and token output."""
