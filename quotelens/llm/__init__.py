"""Operators that prepare web archives and text corpora for model training."""
