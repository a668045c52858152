"""Structured Streaming jobs. Each job resumes from its checkpoint on restart."""
