"""Readers and writers for CSV, the statement feed, versioned directories, keyed tables and saved models."""
