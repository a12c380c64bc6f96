"""Operators that prepare text for training: cleaning, matching, packing, storage."""
