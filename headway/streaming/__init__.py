"""Structured Streaming form of the hourly rollups."""
