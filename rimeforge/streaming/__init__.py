"""Structured Streaming jobs. Each resumes from a checkpoint stored in its target folder."""
