"""Structured Streaming versions of the checkout jobs: exactly-once sinks that a
restart from the checkpoint resumes without loss or duplicates."""
