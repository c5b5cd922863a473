"""Repeated passage detection using a distributed suffix array."""
