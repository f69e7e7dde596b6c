"""Structured Streaming jobs over the top-up and scoring-request streams."""
