"""Structured Streaming jobs. Each resumes after a restart without dropping or duplicating rows."""
