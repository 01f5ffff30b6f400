"""Readers and writers for feeds, feature files, models and incrementally updated tables."""
