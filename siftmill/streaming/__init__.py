"""File-based Structured Streaming jobs that produce the same results as their batch equivalents."""
