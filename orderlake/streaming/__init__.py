"""Structured Streaming jobs that keep raw tables, marts and quality counts current."""
