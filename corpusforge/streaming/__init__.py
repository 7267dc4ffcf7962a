"""Streaming corpus refresh."""
