"""Structured Streaming jobs over scoring requests: decode, score and monitor."""
