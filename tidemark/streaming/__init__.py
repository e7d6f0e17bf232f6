"""Structured Streaming jobs. Each resumes from its checkpoint and commits a batch only once."""
