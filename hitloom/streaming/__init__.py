"""Stateful Structured Streaming views over the event and log feeds."""
