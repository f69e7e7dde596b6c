"""Operators for preparing text corpora at scale: sharding, deduplication, mixing, extraction, scoring and packing.

Nothing else in the package imports this subpackage.
"""
