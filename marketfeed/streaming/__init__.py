"""Structured Streaming jobs: the consumer and the stateful topic views."""
