"""Shared corpus utilities: text arrays, hashing, and distributed counting and sorting."""
