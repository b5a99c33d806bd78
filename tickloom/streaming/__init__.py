"""Structured Streaming jobs. Each resumes from its store after a restart."""
