"""Structured Streaming jobs: landed pages and crawls processed as they arrive."""
