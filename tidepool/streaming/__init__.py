"""Structured Streaming forms of the jobs, and a runner that replays tables as streams."""
