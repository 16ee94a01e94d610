"""The warehouse jobs: silver, dimensions, fact, extraction, end-to-end runs,
replay, reports and data-quality checks."""
