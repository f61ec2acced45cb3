"""Shared test utilities: sample rows, generated edge-case tables and expected results."""
