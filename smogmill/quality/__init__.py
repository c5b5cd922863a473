"""Data quality checks for the feed, its readings and the reporting stations."""
