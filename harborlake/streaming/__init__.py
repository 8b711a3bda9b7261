"""Structured Streaming versions of the split, throughput and clearance-alert jobs."""
