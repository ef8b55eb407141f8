"""Operators that prepare text for language-model training: cleaning, deduplication, scoring, packing and sharding."""
