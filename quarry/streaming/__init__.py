"""Structured Streaming runners and the streaming tweet and mention jobs."""
