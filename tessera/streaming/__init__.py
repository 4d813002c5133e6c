"""Structured Streaming versions of the batch jobs, with durable progress for restarts."""
