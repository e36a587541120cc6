"""Structured Streaming variants of the bronze load, quarantine, quality counts and daily mart."""
