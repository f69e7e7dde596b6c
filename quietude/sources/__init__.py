"""Readers and writers for the canonical tables and for operator extracts."""
