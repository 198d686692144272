"""Readers and writers for the candle tables and the feed."""
