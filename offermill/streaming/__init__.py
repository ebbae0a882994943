"""Structured Streaming jobs. Each processes the available data, stops, and resumes from its checkpoint on restart."""
