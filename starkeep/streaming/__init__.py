"""Structured Streaming jobs: landing ingestion, extraction past the mark,
de-duplication of file lines and a continuously maintained units report."""
