"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Per-document operators add columns to their
input without a shuffle. Operators that compare documents shuffle fingerprints first, and shuffle
the full text only when necessary.
"""
