"""Structured Streaming jobs that incrementally update stores, features and scores as statements arrive."""
