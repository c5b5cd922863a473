"""Batch jobs that read from storage, apply operators and write results. All are safe to rerun."""
