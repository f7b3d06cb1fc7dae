"""Structured Streaming form of the recurring POS import."""
