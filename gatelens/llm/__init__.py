"""Operators that clean, filter, deduplicate and mix text corpora."""
