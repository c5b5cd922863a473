"""Sparse models and distributed training on sharded data."""
