"""Structured Streaming jobs that build bars and signals from the candle stream."""
