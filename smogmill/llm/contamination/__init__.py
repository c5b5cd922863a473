"""Benchmark contamination detection using greedy string tiling."""
