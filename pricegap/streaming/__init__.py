"""Structured Streaming jobs. Their results do not depend on batch boundaries or restarts."""
