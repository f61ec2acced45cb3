"""Structured Streaming jobs. Each keeps its tables and its checkpoint in one output folder."""
