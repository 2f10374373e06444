"""Structured Streaming drivers of the sync and of arrival monitoring."""
