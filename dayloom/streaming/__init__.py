"""Structured Streaming entry points: each starts a query that resumes from its checkpoint."""
